-- uses: monthly_cases, climate_panel_load
WITH entries AS (
    SELECT region, year_month, cases, temperature, humidity, precipitation,
           round(sin(2 * pi() * (year_month % 100) / 12), 9) + 0.0 AS sin_month,
           round(cos(2 * pi() * (year_month % 100) / 12), 9) + 0.0 AS cos_month,
           lag(cases, 1) OVER series AS lag1, lag(cases, 2) OVER series AS lag2,
           lag(cases, 3) OVER series AS lag3, lag(cases, 12) OVER series AS lag12,
           lag(precipitation) OVER series AS precipitation_lag1,
           lag(temperature) OVER series AS temperature_lag1,
           if(year_month < 202400, 'train', 'test') AS split
    FROM monthly_cases JOIN climate_panel_load USING (region, year_month)
    WINDOW series AS (PARTITION BY region ORDER BY year_month)
)
SELECT * FROM entries WHERE COLUMNS(*) IS NOT NULL
