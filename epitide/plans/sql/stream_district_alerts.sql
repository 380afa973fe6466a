-- uses: reports, district_endemic_channel
WITH alerts AS (
    SELECT geo_code, week, count(*) OVER filed AS cases, coalesce(p75, 0) AS threshold,
           report_id AS trigger_report_id, reported_at::DATE AS alert_date
    FROM reports LEFT JOIN district_endemic_channel USING (geo_code, week)
    WHERE year = 2025 AND week <= 52 AND geo_code IS NOT NULL
    WINDOW filed AS (PARTITION BY geo_code, week)
    QUALIFY row_number() OVER (filed ORDER BY reported_at, report_id) = threshold + 1
), starts AS (
    SELECT *, if(lag(week) OVER district = week - 1, NULL, week) AS start
    FROM alerts
    WINDOW district AS (PARTITION BY geo_code ORDER BY week)
)
SELECT * EXCLUDE (start),
       week + 1 - max(start) OVER (PARTITION BY geo_code ORDER BY week) AS streak
FROM starts
