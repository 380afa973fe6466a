-- uses: district_months, climate_anomalies
WITH unusual AS (
    SELECT geo_code, region, year_month,
           round(ln(1 + cases) - avg(ln(1 + cases)) OVER same_month, 9) AS y
    FROM district_months
    WINDOW same_month AS (PARTITION BY geo_code, year_month % 100)
), weather AS (
    SELECT region, measure, year_month, anomaly AS x, unnest([1, 2, 3]) AS lead_months
    FROM climate_anomalies
    WHERE measure <> 'temperature'
)
SELECT geo_code, measure, u.region, lead_months, count(*) AS pairs,
       if(count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1,
          round(corr(x, y), 9) + 0.0, NULL) AS correlation
FROM unusual AS u
JOIN weather AS w
  ON w.region = u.region
 AND w.year_month // 100 * 12 + w.year_month % 100 + lead_months
     = u.year_month // 100 * 12 + u.year_month % 100
GROUP BY geo_code, measure, u.region, lead_months
HAVING correlation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY geo_code, measure ORDER BY correlation DESC, lead_months)
        = 1
