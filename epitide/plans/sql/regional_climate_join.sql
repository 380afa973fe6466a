-- uses: monthly_cases
SELECT region, year_month, cases,
       if(isfinite(temperature), temperature, NULL) AS temperature,
       if(isfinite(humidity), humidity, NULL) AS humidity,
       if(isfinite(precipitation), precipitation, NULL) AS precipitation
FROM monthly_cases JOIN climate_monthly USING (region, year_month)
