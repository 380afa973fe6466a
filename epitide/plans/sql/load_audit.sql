WITH parsed AS (
    SELECT TRY_CAST(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS y,
           TRY_CAST(regexp_extract(week, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS w
    FROM notifications
)
SELECT count(*) AS rows_read,
       count(*) FILTER (y BETWEEN 2000 AND 2024 AND w BETWEEN 1 AND 53) AS rows_kept,
       rows_read - rows_kept AS rows_discarded,
       count(*) FILTER (y IS NULL) AS year_unreadable,
       count(*) FILTER (y NOT BETWEEN 2000 AND 2024) AS year_out_of_range,
       count(*) FILTER (y BETWEEN 2000 AND 2024 AND w IS NULL) AS week_unreadable,
       count(*) FILTER (y BETWEEN 2000 AND 2024 AND w NOT BETWEEN 1 AND 53) AS week_out_of_range
FROM parsed
