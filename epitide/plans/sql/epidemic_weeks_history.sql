-- uses: district_weeks
WITH baselines AS (
    SELECT judged_year, year
    FROM (SELECT y AS judged_year, unnest(range(2000, y)) AS year FROM range(2007, 2025) AS t(y))
    WHERE year NOT IN (2017, 2023)
    QUALIFY row_number() OVER (PARTITION BY judged_year ORDER BY year DESC) <= 7
), channels AS (
    SELECT geo_code, judged_year AS year, week,
           round_even(quantile_cont(cases, 0.25), 0)::BIGINT AS p25,
           round_even(quantile_cont(cases, 0.5), 0)::BIGINT AS p50,
           round_even(quantile_cont(cases, 0.75), 0)::BIGINT AS p75
    FROM district_weeks JOIN baselines USING (year)
    GROUP BY geo_code, judged_year, week
), zones AS (
    SELECT geo_code, year::INTEGER AS year, week,
           CASE WHEN cases > p75 THEN 'epidemia' WHEN cases > p50 THEN 'alerta'
                WHEN cases > p25 THEN 'seguridad' WHEN cases <= p25 THEN 'exito' END AS zone
    FROM district_weeks JOIN channels USING (geo_code, year, week)
)
SELECT geo_code, year,
       count_if(zone = 'epidemia')::INTEGER AS epidemic_weeks,
       count_if(zone = 'alerta')::INTEGER AS alert_weeks,
       count_if(zone = 'seguridad')::INTEGER AS safe_weeks,
       count_if(zone = 'exito')::INTEGER AS success_weeks,
       min(week) FILTER (zone = 'epidemia') AS first_epidemic_week
FROM zones
GROUP BY geo_code, year
