-- uses: accident_clean
SELECT CASE grouping(month, state_name) WHEN 1 THEN 'month' WHEN 2 THEN 'state' ELSE 'total' END
           AS level,
       month, state_name, count(*) AS accidents, coalesce(sum(deaths), 0)::BIGINT AS deaths,
       avg(casualties) AS mean_casualties
FROM (SELECT *, month(accident_date)::INTEGER AS month FROM accident_clean)
WHERE year(accident_date) = 2022
GROUP BY GROUPING SETS ((), (month), (state_name))
