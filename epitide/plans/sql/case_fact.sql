SELECT printf('%d-W%02d', year, week) AS period_key, year, week,
       upper(trim(region, ' ')) AS region,
       upper(trim(province, ' ')) AS province,
       upper(trim(district, ' ')) AS district,
       geo_code, health_office,
       CASE WHEN upper(disease) LIKE '%SIN SIGNOS%' THEN 'Sin signos de alarma'
            WHEN upper(disease) LIKE '%CON SIGNOS%' THEN 'Con signos de alarma'
            WHEN upper(disease) LIKE '%GRAVE%' THEN 'Grave'
            ELSE 'Otro' END AS severity,
       upper(trim(diagnosis_code, ' ')) AS diagnosis_code,
       (severity = 'Grave')::INTEGER AS is_severe,
       CASE upper(trim(sex, ' ')) WHEN 'M' THEN 'Masculino' WHEN 'F' THEN 'Femenino'
            ELSE 'No especificado' END AS sex,
       TRY_CAST(regexp_extract(age, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)::DOUBLE
           / CASE upper(trim(age_unit, ' ')) WHEN 'M' THEN 12 WHEN 'D' THEN 365 ELSE 1 END
           AS age_years,
       CASE WHEN age_years IS NULL THEN 'Sin dato'
            WHEN age_years >= 60 THEN '60+' WHEN age_years >= 45 THEN '45-59'
            WHEN age_years >= 30 THEN '30-44' WHEN age_years >= 18 THEN '18-29'
            WHEN age_years >= 12 THEN '12-17' WHEN age_years >= 5 THEN '5-11'
            ELSE '0-4' END AS age_band,
       1 AS cases
FROM (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS year,
        TRY_CAST(regexp_extract(week, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS week
    )
    FROM notifications
)
WHERE year BETWEEN 2000 AND 2024 AND week BETWEEN 1 AND 53
