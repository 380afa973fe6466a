-- uses: reports
SELECT region, year, week,
       count(*) FILTER (delay < 28) AS on_time, count(*) FILTER (delay >= 28) AS late,
       max(delay)::INTEGER AS max_delay_days, avg(delay) AS mean_delay_days
FROM (SELECT *, reported_at::DATE - make_date(year, 1, 1) - 7 * (week - 1) AS delay FROM reports)
GROUP BY region, year, week
