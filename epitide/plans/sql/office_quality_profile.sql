-- uses: case_fact
SELECT upper(trim(health_office, ' ')) AS health_office, year, count(*) AS cases,
       count(*) FILTER (sex = 'No especificado') AS no_sex,
       count(*) FILTER (age_band = 'Sin dato') AS no_age,
       count(*) FILTER (severity = 'Otro') AS no_severity,
       count(*) FILTER (
           severity = 'Sin signos de alarma' AND diagnosis_code IS DISTINCT FROM 'A97.0'
           OR severity = 'Con signos de alarma' AND diagnosis_code IS DISTINCT FROM 'A97.1'
           OR severity = 'Grave' AND diagnosis_code IS DISTINCT FROM 'A97.2'
       ) AS code_mismatch,
       count(*) FILTER (geo_code IS NULL OR NOT regexp_full_match(geo_code, '[0-9]{6}'))
           AS bad_geo_code,
       count(*) FILTER (
           NOT coalesce(region <> '' AND province <> '' AND district <> ''
                    AND NOT contains(region || province || district, chr(65533)), false)
       ) AS damaged_name
FROM case_fact
GROUP BY 1, 2
