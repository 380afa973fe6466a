-- uses: case_fact, geography_conformed
WITH calendar AS (
    SELECT *, unnest(range(1, 53))::INTEGER AS week
    FROM (SELECT geo_code, unnest(range(2000, 2025))::INTEGER AS year FROM geography_conformed)
)
SELECT geo_code, year, week, count(cases) AS cases
FROM calendar LEFT JOIN case_fact USING (geo_code, year, week)
GROUP BY ALL
