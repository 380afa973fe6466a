-- uses: export_fields, export_files_load
WITH lines AS (
    SELECT *, line_no <> 1 AND NOT blank AS is_record, len(bad_columns) = 0 AS accepted
    FROM export_fields LEFT JOIN export_files_load USING (file_id, line_no)
)
SELECT file_id, accepted, bad_columns,
       count(*) FILTER (line_no <> 1 AND blank) AS blank_lines,
       count(*) FILTER (is_record) AS records,
       if(accepted, count(*) FILTER (is_record AND len(fields) < len(names)), NULL)
           AS short_records,
       if(accepted, count(*) FILTER (is_record AND len(fields) > len(names)), NULL)
           AS long_records,
       count(cases) AS kept
FROM lines
GROUP BY file_id, accepted, bad_columns
