-- uses: climate_panel_load
SELECT region, year_month, measure, observed,
       avg(observed) OVER same_month AS normal,
       (count(*) OVER same_month)::INTEGER AS years,
       round(observed - normal, 9) + 0.0 AS anomaly
FROM climate_panel_load UNPIVOT (observed FOR measure IN (temperature, humidity, precipitation))
WINDOW same_month AS (PARTITION BY region, measure, year_month % 100)
