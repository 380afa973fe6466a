-- uses: case_fact, dim_time, district_kpis
WITH calendar AS (
    SELECT geo_code, year, week FROM district_kpis JOIN dim_time ON period_key >= first_period
), weeks AS (
    SELECT geo_code, year, week, count(cases) AS cases
    FROM calendar LEFT JOIN case_fact USING (geo_code, year, week)
    GROUP BY ALL
)
SELECT geo_code, year, week, cases,
       round(sin(2 * pi() * week / 52), 9) + 0.0 AS sin_week,
       round(cos(2 * pi() * week / 52), 9) + 0.0 AS cos_week,
       lag(cases, 1) OVER series AS lag1, lag(cases, 2) OVER series AS lag2,
       lag(cases, 4) OVER series AS lag4, lag(cases, 52) OVER series AS lag52,
       ln(1 + cases) AS target, if(year <= 2023, 'train', 'test') AS split
FROM weeks
WINDOW series AS (PARTITION BY geo_code ORDER BY year, week)
QUALIFY lag52 IS NOT NULL
