-- uses: district_endemic_channel
WITH marked AS (
    SELECT *, count_if(zone <> 'epidemia') OVER (PARTITION BY geo_code ORDER BY week) AS calm_weeks
    FROM district_endemic_channel
)
SELECT geo_code, min(week) AS start_week, max(week) AS end_week, count(*)::INTEGER AS weeks,
       sum(current_cases)::BIGINT AS cases, sum(current_cases - p75)::BIGINT AS excess_cases,
       first(week ORDER BY current_cases DESC, week) AS peak_week
FROM marked
WHERE zone = 'epidemia'
GROUP BY geo_code, calm_weeks
