-- uses: district_monthly_series
WITH lagged AS (
    SELECT geo_code, year_month, cases AS actual,
           lag(cases, 1) OVER series AS persistence, lag(cases, 12) OVER series AS seasonal_naive
    FROM district_monthly_series
    WINDOW series AS (PARTITION BY geo_code ORDER BY year_month)
)
SELECT geo_code, model, year_month, actual, predicted
FROM lagged UNPIVOT (predicted FOR model IN (persistence, seasonal_naive))
WHERE year_month > 202400
