-- uses: case_fact, export_files_load, feed_corrections_merge
SELECT 'archive' AS source, NULL::BIGINT AS file_id, NULL::INTEGER AS line_no,
       NULL::BIGINT AS report_id, *
FROM case_fact
UNION ALL BY NAME
SELECT 'export' AS source, * FROM export_files_load
UNION ALL BY NAME
SELECT 'feed' AS source, * EXCLUDE (correction_id) FROM feed_corrections_merge
