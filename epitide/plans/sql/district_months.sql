-- uses: case_months, geography_conformed, study_months
WITH calendar AS (
    SELECT geo_code, region, unnest((SELECT list(year_month) FROM study_months)) AS year_month
    FROM geography_conformed
)
SELECT geo_code, calendar.region, year_month,
       count(cases) AS cases, count(*) FILTER (is_severe = 1) AS severe_cases
FROM calendar LEFT JOIN case_months USING (geo_code, year_month)
GROUP BY ALL
