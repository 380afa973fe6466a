-- uses: case_fact
SELECT region, year, severity, count(*) AS cases,
       quantile_disc(age_years, 0.25) AS p25,
       quantile_disc(age_years, 0.5) AS p50,
       quantile_disc(age_years, 0.75) AS p75
FROM case_fact
WHERE age_years IS NOT NULL
GROUP BY ALL
