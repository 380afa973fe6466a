-- uses: case_fact
SELECT DISTINCT period_key, year, week FROM case_fact
