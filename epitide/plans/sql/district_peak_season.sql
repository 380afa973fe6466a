-- uses: district_weeks
WITH weeks AS (
    SELECT geo_code, week, sum(cases)::BIGINT AS cases FROM district_weeks GROUP BY ALL
), stretches AS (
    SELECT geo_code, week AS season_start, week + 6 AS season_end,
           (sum(cases) OVER (district ORDER BY week ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING))
               ::BIGINT AS season_cases,
           season_cases / sum(cases) OVER district AS season_share,
           first(week) OVER (district ORDER BY cases DESC, week) AS peak_week
    FROM weeks
    WINDOW district AS (PARTITION BY geo_code)
)
SELECT * FROM stretches
WHERE season_end <= 52 AND season_cases > 0
QUALIFY row_number() OVER (PARTITION BY geo_code ORDER BY season_cases DESC, season_start) = 1
