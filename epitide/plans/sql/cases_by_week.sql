-- uses: case_fact
SELECT year, week, count(*) AS cases FROM case_fact GROUP BY ALL
