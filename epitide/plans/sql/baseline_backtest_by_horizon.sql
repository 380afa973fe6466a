-- uses: district_monthly_series
WITH months AS (
    SELECT *, row_number() OVER series AS nth, lag(cases, 12) OVER series AS year_before
    FROM district_monthly_series
    WINDOW series AS (PARTITION BY geo_code ORDER BY year_month)
), targets AS (
    SELECT *, unnest(range(1, 13))::INTEGER AS horizon FROM months WHERE year_month > 201900
)
SELECT t.geo_code, horizon, count(*) AS folds,
       avg(abs(t.cases - origin.cases)) AS persistence_mae,
       avg(abs(t.cases - t.year_before)) AS seasonal_mae,
       CASE WHEN persistence_mae < seasonal_mae THEN 'persistence'
            WHEN persistence_mae > seasonal_mae THEN 'seasonal_naive'
            ELSE 'tie' END AS better
FROM targets AS t
JOIN months AS origin ON origin.geo_code = t.geo_code AND origin.nth = t.nth - horizon
WHERE origin.nth >= 24
GROUP BY t.geo_code, horizon
