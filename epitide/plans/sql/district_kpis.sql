-- uses: case_fact
WITH located AS (
    SELECT *, count(*) OVER (PARTITION BY geo_code, year) AS year_cases
    FROM case_fact
    WHERE geo_code IS NOT NULL
)
SELECT geo_code, count(*) AS total_cases, sum(is_severe)::BIGINT AS total_severe,
       round_even(10000 * total_severe / nullif(total_cases, 0), 0) / 100 AS severe_pct,
       min(period_key) AS first_period, max(period_key) AS last_period,
       first(year ORDER BY year_cases DESC, year) AS peak_year,
       max(year_cases) AS peak_year_cases,
       count(*) FILTER (year >= 2023) AS recent_cases,
       round_even(10000 * recent_cases / nullif(total_cases, 0), 0) / 100 AS recent_pct
FROM located
GROUP BY geo_code
