-- uses: case_fact
SELECT age_band, count(*) AS cases FROM case_fact GROUP BY ALL
