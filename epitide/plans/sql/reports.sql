-- uses: report_versions
SELECT * FROM report_versions WHERE correction_id IS NULL
