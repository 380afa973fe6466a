-- uses: case_fact
SELECT sex, count(*) AS cases FROM case_fact GROUP BY ALL
