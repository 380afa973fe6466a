-- uses: case_fact
WITH spelled AS (
    SELECT geo_code, region, province, district, count(*) AS uses,
           coalesce(region <> '' AND province <> '' AND district <> ''
                    AND NOT contains(region || province || district, chr(65533)), false) AS intact
    FROM case_fact
    WHERE geo_code IS NOT NULL
    GROUP BY geo_code, region, province, district
)
SELECT geo_code, region, province, district,
       count(*) OVER (PARTITION BY geo_code) AS spellings,
       (sum(uses) OVER (PARTITION BY geo_code))::BIGINT AS cases
FROM spelled
QUALIFY row_number() OVER (
    PARTITION BY geo_code
    ORDER BY intact DESC, uses DESC, region NULLS LAST, province NULLS LAST, district NULLS LAST
) = 1
