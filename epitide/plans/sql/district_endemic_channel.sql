-- uses: district_weeks
SELECT geo_code, week,
       round_even(quantile_cont(cases, 0.25) FILTER (baseline), 0)::BIGINT AS p25,
       round_even(quantile_cont(cases, 0.5) FILTER (baseline), 0)::BIGINT AS p50,
       round_even(quantile_cont(cases, 0.75) FILTER (baseline), 0)::BIGINT AS p75,
       max(cases) FILTER (year = 2024) AS current_cases,
       max(cases) FILTER (year = 2023) AS previous_cases,
       CASE WHEN current_cases > p75 THEN 'epidemia' WHEN current_cases > p50 THEN 'alerta'
            WHEN current_cases > p25 THEN 'seguridad' ELSE 'exito' END AS zone,
       (count_if(zone = 'epidemia') OVER (PARTITION BY geo_code))::INTEGER AS epidemic_weeks
FROM (SELECT *, year IN (2015, 2016, 2018, 2019, 2020, 2021, 2022) AS baseline FROM district_weeks)
GROUP BY geo_code, week
