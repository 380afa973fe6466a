SELECT region, year_month,
       avg(temperature) FILTER (isfinite(temperature)) AS temperature,
       avg(humidity) FILTER (isfinite(humidity)) AS humidity,
       avg(precipitation) FILTER (isfinite(precipitation)) AS precipitation,
       count(*) AS source_rows
FROM climate_monthly
WHERE year_month > 0 AND year_month % 100 BETWEEN 1 AND 12
GROUP BY region, year_month
