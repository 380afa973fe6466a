-- uses: case_fact, dim_time, geography_conformed
SELECT g.region, g.province, t.year, f.severity,
       count(*) AS cases, count(DISTINCT geo_code) AS districts
FROM case_fact AS f
JOIN dim_time AS t USING (period_key)
JOIN geography_conformed AS g USING (geo_code)
WHERE t.year IN (2023, 2024)
GROUP BY ALL
