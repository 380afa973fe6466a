-- uses: reports
WITH known AS (
    SELECT region, year, week, make_date(year, 1, 1) + 7 * (week - 1) AS started,
           (DATE '2025-12-31' - started)::INTEGER AS age_days,
           greatest(reported_at::DATE - started, 0) AS delay
    FROM reports
    WHERE year = 2025 AND reported_at::DATE <= DATE '2025-12-31'
), steps AS (
    SELECT day, avg((delay < day)::INTEGER) AS sooner
    FROM (SELECT delay, unnest(range(delay, age_days + 1)) AS day FROM known)
    GROUP BY day
), weeks AS (
    SELECT region, year, week, age_days, count(*) AS reported FROM known GROUP BY ALL
), rated AS (
    SELECT *, (SELECT coalesce(product(sooner), 1) FROM steps WHERE day > age_days) AS completeness
    FROM weeks
)
SELECT *, if(round(completeness, 9) >= 0.2, reported / completeness, NULL) AS expected FROM rated
