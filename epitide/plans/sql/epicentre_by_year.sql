-- uses: cases_by_region_year
WITH leaders AS (
    SELECT year, region, cases, cases / sum(cases) OVER (PARTITION BY year) AS year_share
    FROM cases_by_region_year
    WHERE region IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY cases DESC, region) = 1
)
SELECT *, lag(region) OVER (ORDER BY year) AS previous_region,
       coalesce(previous_region <> region, false) AS moved
FROM leaders
