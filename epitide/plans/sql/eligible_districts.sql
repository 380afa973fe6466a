-- uses: district_months
WITH observed AS (
    SELECT *, row_number() OVER (PARTITION BY geo_code ORDER BY year_month) AS nth
    FROM district_months
    WHERE cases > 0
)
SELECT geo_code, count(*) AS observed_months,
       count(*) FILTER (nth > 12 AND year_month < 202400) AS train_rows,
       count(*) FILTER (nth > 12 AND year_month > 202400) AS test_rows,
       train_rows >= 24 AND test_rows >= 6 AS eligible
FROM observed
GROUP BY geo_code
