-- uses: monthly_cases, national_climate
WITH entries AS (
    SELECT year_month, cases, temperature, humidity, precipitation,
           year_month // 100 AS year, year_month % 100 AS month,
           round(sin(2 * pi() * month / 12), 9) + 0.0 AS sin_month,
           round(cos(2 * pi() * month / 12), 9) + 0.0 AS cos_month,
           lag(cases, 1) OVER series AS lag1, lag(cases, 2) OVER series AS lag2,
           lag(cases, 3) OVER series AS lag3, lag(cases, 12) OVER series AS lag12,
           lag(precipitation, 1) OVER series AS precipitation_lag1,
           lag(temperature, 1) OVER series AS temperature_lag1,
           lag(humidity, 1) OVER series AS humidity_lag1,
           lag(precipitation, 2) OVER series AS precipitation_lag2,
           lag(temperature, 2) OVER series AS temperature_lag2,
           lag(humidity, 2) OVER series AS humidity_lag2
    FROM monthly_cases JOIN national_climate USING (year_month)
    WHERE level = 'national'
    WINDOW series AS (ORDER BY year_month)
)
SELECT * FROM entries WHERE COLUMNS(*) IS NOT NULL
