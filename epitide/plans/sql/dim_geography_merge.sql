-- uses: geography_conformed, reports
WITH latest AS (
    SELECT geo_code, region, province, district, report_id AS source_report_id
    FROM reports
    WHERE geo_code IS NOT NULL AND region <> '' AND province <> '' AND district <> ''
      AND NOT contains(region || province || district, chr(65533))
    QUALIFY row_number() OVER (PARTITION BY geo_code ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT l.*,
       CASE WHEN g.geo_code IS NULL THEN 'inserted'
            WHEN g.region = l.region AND g.province = l.province AND g.district = l.district
                THEN 'unchanged'
            ELSE 'updated' END AS status
FROM latest AS l LEFT JOIN geography_conformed AS g ON g.geo_code = l.geo_code
UNION ALL
SELECT geo_code, region, province, district, NULL, 'unchanged'
FROM geography_conformed ANTI JOIN latest USING (geo_code)
