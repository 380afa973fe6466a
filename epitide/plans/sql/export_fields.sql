-- Every line split into fields, beside the column names of its file.
WITH split AS (
    SELECT file_id, line_no, trim(line_text, ' ') = '' AS blank,
           list_transform(
               regexp_extract_all(
                   if(line_no = 1, lower(regexp_replace(line_text, '^\x{FEFF}', '')), line_text)
                       || ';',
                   '("[^"]*"|[^;]*);', 1),
               lambda field: regexp_replace(field, '^"([^"]*)"$', '\1')) AS fields
    FROM export_lines
)
SELECT line.*, header.fields AS names,
       list_filter(
           ['age', 'age_unit', 'diagnosis_code', 'disease', 'district', 'geo_code',
            'health_office', 'province', 'region', 'sex', 'week', 'year'],
           lambda needed: coalesce(len(list_filter(names, lambda name: name = needed)), 0) <> 1
       ) AS bad_columns
FROM split AS line
LEFT JOIN split AS header ON header.file_id = line.file_id AND header.line_no = 1
