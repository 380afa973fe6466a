-- uses: district_months
SELECT geo_code, year_month, cases, severe_cases
FROM district_months
QUALIFY sum(cases) OVER (PARTITION BY geo_code ORDER BY year_month) > 0
