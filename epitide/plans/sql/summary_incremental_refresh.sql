-- uses: case_fact, feed_corrections_merge
SELECT geo_code, year, week, count(*) AS cases, sum(is_severe)::BIGINT AS severe_cases,
       count(report_id) AS feed_cases
FROM (SELECT * FROM case_fact UNION ALL BY NAME SELECT * FROM feed_corrections_merge)
GROUP BY geo_code, year, week
