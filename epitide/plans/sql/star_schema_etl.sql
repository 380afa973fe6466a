-- uses: case_fact
SELECT 'year' AS summary, year, NULL::INTEGER AS week, NULL::VARCHAR AS label,
       count(*) AS cases, sum(is_severe)::BIGINT AS severe_cases
FROM case_fact GROUP BY year
UNION ALL SELECT 'year_week', year, week, NULL, count(*), NULL FROM case_fact GROUP BY year, week
UNION ALL SELECT 'region', NULL, NULL, region, count(*), sum(is_severe)::BIGINT
          FROM case_fact GROUP BY region
UNION ALL SELECT 'severity', NULL, NULL, severity, count(*), NULL FROM case_fact GROUP BY severity
UNION ALL SELECT 'age_band', NULL, NULL, age_band, count(*), NULL FROM case_fact GROUP BY age_band
UNION ALL SELECT 'sex', NULL, NULL, sex, count(*), NULL FROM case_fact GROUP BY sex
UNION ALL SELECT 'region_year', year, NULL, region, count(*), NULL
          FROM case_fact GROUP BY region, year
