-- uses: reports, endemic_channel
WITH weeks AS (
    SELECT year, week, count(*) AS cases, sum(is_severe)::BIGINT AS severe_cases
    FROM reports
    WHERE year = 2025
    GROUP BY ALL
)
SELECT weeks.*, p25, p50, p75,
       CASE WHEN cases > p75 THEN 'epidemia' WHEN cases > p50 THEN 'alerta'
            WHEN cases > p25 THEN 'seguridad' WHEN cases <= p25 THEN 'exito' END AS zone
FROM weeks LEFT JOIN endemic_channel USING (week)
