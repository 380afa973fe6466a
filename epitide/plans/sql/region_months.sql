-- uses: cases_by_region, monthly_cases, study_months
WITH calendar AS (
    SELECT region, unnest((SELECT list(year_month) FROM study_months)) AS year_month
    FROM cases_by_region
    WHERE region IS NOT NULL
)
SELECT region, year_month, coalesce(cases, 0) AS cases
FROM calendar LEFT JOIN monthly_cases USING (region, year_month)
