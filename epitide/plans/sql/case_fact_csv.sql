-- uses: case_fact
SELECT * FROM case_fact
