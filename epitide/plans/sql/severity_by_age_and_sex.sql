-- uses: case_fact
SELECT region, age_band, sex,
       list_position(
           ['0-4', '5-11', '12-17', '18-29', '30-44', '45-59', '60+', 'Sin dato'], age_band
       ) AS band_order,
       count(*) AS cases, sum(is_severe)::BIGINT AS severe_cases,
       100 * severe_cases / count(*) AS severe_pct,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_pct
FROM case_fact
GROUP BY region, age_band, sex
