-- uses: cases_by_region
WITH chosen AS (
    SELECT region, (row_number() OVER (ORDER BY cases DESC, region))::INTEGER AS region_rank, cases
    FROM cases_by_region
    WHERE region IS NOT NULL
    QUALIFY region_rank <= 5
)
SELECT *, cases / sum(cases) OVER () AS weight FROM chosen
