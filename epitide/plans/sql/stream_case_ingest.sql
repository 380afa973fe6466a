-- uses: reports
SELECT * EXCLUDE (reported_at, correction_id) FROM reports
