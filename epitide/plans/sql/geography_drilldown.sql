-- uses: case_fact
SELECT 'nation' AS level, year, NULL::VARCHAR AS region, NULL::VARCHAR AS province,
       NULL::VARCHAR AS geo_code, count(*) AS cases, sum(is_severe)::BIGINT AS severe_cases,
       NULL::DOUBLE AS parent_share
FROM case_fact GROUP BY year
UNION ALL
SELECT 'region', year, region, NULL, NULL, count(*), sum(is_severe)::BIGINT,
       count(*) / sum(count(*)) OVER (PARTITION BY year)
FROM case_fact GROUP BY year, region
UNION ALL
SELECT 'province', year, region, province, NULL, count(*), sum(is_severe)::BIGINT,
       count(*) / sum(count(*)) OVER (PARTITION BY year, region)
FROM case_fact GROUP BY year, region, province
UNION ALL
SELECT 'district', year, region, province, geo_code, count(*), sum(is_severe)::BIGINT,
       count(*) / sum(count(*)) OVER (PARTITION BY year, region, province)
FROM case_fact GROUP BY year, region, province, geo_code
