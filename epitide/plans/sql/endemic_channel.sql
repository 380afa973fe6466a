-- uses: cases_by_week
WITH calendar AS (
    SELECT year, unnest(range(1, 53))::INTEGER AS week FROM range(2015, 2025) AS years(year)
), weeks AS (
    SELECT year, week, coalesce(cases, 0) AS cases,
           year IN (2015, 2016, 2018, 2019, 2020, 2021, 2022) AS baseline
    FROM calendar LEFT JOIN cases_by_week USING (year, week)
)
SELECT week,
       round_even(quantile_cont(cases, 0.25) FILTER (baseline), 0)::BIGINT AS p25,
       round_even(quantile_cont(cases, 0.5) FILTER (baseline), 0)::BIGINT AS p50,
       round_even(quantile_cont(cases, 0.75) FILTER (baseline), 0)::BIGINT AS p75,
       max(cases) FILTER (year = 2024) AS current_cases,
       max(cases) FILTER (year = 2023) AS previous_cases,
       CASE WHEN current_cases > p75 THEN 'epidemia' WHEN current_cases > p50 THEN 'alerta'
            WHEN current_cases > p25 THEN 'seguridad' ELSE 'exito' END AS zone
FROM weeks
GROUP BY week
