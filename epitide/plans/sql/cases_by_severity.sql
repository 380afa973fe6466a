-- uses: case_fact
SELECT severity, count(*) AS cases FROM case_fact GROUP BY ALL
