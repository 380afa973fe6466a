SELECT upper(trim(region, ' ')) AS region, y AS year, locality_code
FROM (
    SELECT *,
           TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS y,
           TRY_CAST(regexp_extract(week, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS w
    FROM notifications
)
WHERE y BETWEEN 2000 AND 2024 AND w BETWEEN 1 AND 53
  AND regexp_full_match(locality_code, '[0-9]{10}')
