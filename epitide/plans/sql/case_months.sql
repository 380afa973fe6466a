-- uses: case_fact
SELECT *, (100 * year + month(make_date(year, 1, 1) + 7 * (week - 1)))::INTEGER AS year_month
FROM case_fact
