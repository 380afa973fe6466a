-- uses: cases_by_region, cases_by_region_year
WITH grid AS (
    SELECT region, year, coalesce(cases, 0) AS cases
    FROM (SELECT region, unnest(range(2000, 2025))::INTEGER AS year FROM cases_by_region)
    LEFT JOIN cases_by_region_year USING (region, year)
    WHERE region IS NOT NULL
)
SELECT now.*,
       now.cases / nullif(sum(now.cases) OVER (PARTITION BY now.year), 0) AS year_share,
       CASE WHEN earlier.cases > 0 THEN now.cases / earlier.cases
            WHEN earlier.cases = 0 THEN if(now.cases > 0, 2, 0) END AS trend
FROM grid AS now
LEFT JOIN grid AS earlier ON earlier.region = now.region AND earlier.year = now.year - 1
