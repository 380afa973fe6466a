-- uses: case_fact
SELECT region, year, count(*) AS cases FROM case_fact GROUP BY ALL
