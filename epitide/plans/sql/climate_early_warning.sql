-- uses: region_months, climate_anomalies
WITH months AS (
    SELECT region, year_month // 100 * 12 + year_month % 100 AS month_number,
           cases > list_sort(list(cases) OVER same_month)[19] AS outbreak
    FROM region_months
    WINDOW same_month AS (PARTITION BY region, year_month % 100)
), warnings AS (
    SELECT region, year_month // 100 * 12 + year_month % 100 + 1 AS month_number,
           min(anomaly) > 0 AS warned
    FROM climate_anomalies
    WHERE measure <> 'temperature'
    GROUP BY region, year_month
    HAVING count(*) = 2
)
SELECT region,
       count(*) FILTER (warned AND outbreak) AS hits,
       count(*) FILTER (warned AND NOT outbreak) AS false_alarms,
       count(*) FILTER (NOT warned AND outbreak) AS misses,
       count(*) FILTER (NOT warned AND NOT outbreak) AS quiet,
       hits / nullif(hits + misses, 0) AS sensitivity,
       hits / nullif(hits + false_alarms, 0) AS hit_share
FROM months JOIN warnings USING (region, month_number)
GROUP BY region
