-- uses: case_fact
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(year) = 0, 'year', NULL),
           if(grouping(region) = 0, 'region', NULL),
           if(grouping(severity) = 0, 'severity', NULL),
           if(grouping(sex) = 0, 'sex', NULL),
           if(grouping(age_band) = 0, 'age_band', NULL)), ''), 'total') AS grouped_by,
       year, region, severity, sex, age_band,
       count(*) AS cases, sum(is_severe)::BIGINT AS severe_cases,
       count(DISTINCT geo_code) AS districts
FROM case_fact
GROUP BY CUBE (year, region, severity, sex, age_band)
HAVING count(*) > 0
