-- uses: region_months, climate_panel_load, climate_anomalies
WITH unusual AS (
    SELECT region, year_month,
           round(ln(1 + cases) - avg(ln(1 + cases)) OVER same_month, 9) AS case_anomaly
    FROM region_months SEMI JOIN climate_panel_load USING (region)
    WINDOW same_month AS (PARTITION BY region, year_month % 100)
), asked AS (
    SELECT *, unnest([0, 1, 2, 3]) AS lead_months
    FROM (SELECT *, unnest(['temperature', 'humidity', 'precipitation']) AS measure FROM unusual)
), paired AS (
    SELECT a.*, c.anomaly AS x, if(x IS NULL, NULL, case_anomaly) AS y
    FROM asked AS a
    LEFT JOIN climate_anomalies AS c
      ON c.region = a.region AND c.measure = a.measure
     AND c.year_month // 100 * 12 + c.year_month % 100
         = a.year_month // 100 * 12 + a.year_month % 100 - lead_months
)
SELECT region, measure, lead_months, count(x) AS pairs,
       if(count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1,
          round(corr(x, y), 9) + 0.0, NULL) AS correlation
FROM paired
GROUP BY region, measure, lead_months
