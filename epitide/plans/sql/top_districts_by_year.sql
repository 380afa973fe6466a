-- uses: case_fact
SELECT region, year,
       (row_number() OVER (PARTITION BY region, year ORDER BY count(*) DESC, geo_code))::INTEGER
           AS district_rank,
       geo_code, count(*) AS cases,
       count(*) / sum(count(*)) OVER (PARTITION BY region, year) AS region_share
FROM case_fact
WHERE region IS NOT NULL AND geo_code IS NOT NULL
GROUP BY region, year, geo_code
QUALIFY district_rank <= 5
