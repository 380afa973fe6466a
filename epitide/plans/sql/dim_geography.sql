-- uses: case_fact
SELECT DISTINCT region, province, district, geo_code FROM case_fact
