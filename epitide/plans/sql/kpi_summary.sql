-- uses: case_fact, cases_by_year, cases_by_region
SELECT count(*) AS total_cases,
       count(*) FILTER (is_severe = 1) AS total_severe,
       round_even(10000 * total_severe / nullif(total_cases, 0), 0) / 100 AS severe_pct,
       '2000-2024' AS years_covered,
       (SELECT first(year ORDER BY cases DESC, year) FROM cases_by_year) AS peak_year,
       (SELECT max(cases) FROM cases_by_year) AS peak_year_cases,
       (SELECT first(region ORDER BY cases DESC, region NULLS LAST) FROM cases_by_region)
           AS top_region,
       (SELECT max(cases) FROM cases_by_region) AS top_region_cases,
       (SELECT count(*) FROM cases_by_region) AS region_count,
       count(*) FILTER (year >= 2023) AS recent_cases,
       round_even(10000 * recent_cases / nullif(total_cases, 0), 0) / 100 AS recent_pct
FROM case_fact
