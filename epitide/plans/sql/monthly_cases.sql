-- uses: case_months
SELECT 'national' AS level, NULL::VARCHAR AS region, year_month, count(*) AS cases
FROM case_months
GROUP BY year_month
UNION ALL
SELECT 'region', region, year_month, count(*)
FROM case_months
WHERE region IS NOT NULL
GROUP BY region, year_month
