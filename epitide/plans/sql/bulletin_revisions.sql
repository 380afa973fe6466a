-- uses: report_versions
WITH bulletins AS (
    SELECT DISTINCT filed_on + (7 - (isodow(filed_on) + 4) % 7)::INTEGER AS bulletin_date
    FROM (
        SELECT reported_at::DATE AS filed_on FROM weekly_feed
        UNION ALL SELECT corrected_at::DATE FROM feed_corrections
    )
), deciding AS (
    SELECT bulletin_date, report_id, correction_id, change_kind
    FROM (
        SELECT report_id, reported_at AS filed_at FROM weekly_feed
        UNION ALL BY NAME
        SELECT report_id, corrected_at AS filed_at, correction_id, change_kind FROM feed_corrections
    ) JOIN bulletins ON filed_at::DATE < bulletin_date
    QUALIFY row_number() OVER (
        PARTITION BY bulletin_date, report_id
        ORDER BY correction_id IS NULL, filed_at DESC, correction_id DESC
    ) = 1
), counted AS (
    SELECT geo_code, year, week, bulletin_date, cases, is_severe
    FROM deciding AS d JOIN report_versions AS v
        ON v.report_id = d.report_id AND v.correction_id IS NOT DISTINCT FROM d.correction_id
    WHERE d.change_kind IS DISTINCT FROM 'WITHDRAW'
    UNION ALL
    SELECT *, 0, 0 FROM (SELECT DISTINCT geo_code, year, week FROM report_versions), bulletins
), editions AS (
    SELECT geo_code, year, week, bulletin_date,
           sum(cases)::BIGINT AS cases, sum(is_severe)::BIGINT AS severe_cases
    FROM counted
    GROUP BY ALL
), revised AS (
    SELECT *, cases - lag(cases, 1, 0) OVER earlier AS cases_change
    FROM editions
    WINDOW earlier AS (PARTITION BY geo_code, year, week ORDER BY bulletin_date)
    QUALIFY cases_change <> 0 OR severe_cases <> lag(severe_cases, 1, 0) OVER earlier
)
SELECT *, lead(bulletin_date) OVER (PARTITION BY geo_code, year, week ORDER BY bulletin_date)
    AS superseded_on
FROM revised
