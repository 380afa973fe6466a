-- uses: case_fact
SELECT region, count(*) AS cases, sum(is_severe)::BIGINT AS severe_cases FROM case_fact GROUP BY ALL
