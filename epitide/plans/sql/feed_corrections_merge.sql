-- uses: report_versions
WITH deciding AS (
    SELECT report_id, correction_id, change_kind
    FROM feed_corrections
    QUALIFY row_number() OVER (
        PARTITION BY report_id ORDER BY corrected_at DESC, correction_id DESC
    ) = 1
)
SELECT v.* EXCLUDE (reported_at)
FROM report_versions AS v LEFT JOIN deciding AS d ON d.report_id = v.report_id
WHERE v.correction_id IS NOT DISTINCT FROM d.correction_id
  AND d.change_kind IS DISTINCT FROM 'WITHDRAW'
