-- uses: baseline_forecasts
WITH errors AS (
    SELECT geo_code, model, actual - predicted AS error,
           actual - avg(actual) OVER (PARTITION BY geo_code, model) AS deviation
    FROM baseline_forecasts
)
SELECT geo_code, model, count(*) AS months,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       round(1 - sum(error * error) / nullif(sum(deviation * deviation), 0), 9) + 0.0 AS r2
FROM errors
GROUP BY geo_code, model
