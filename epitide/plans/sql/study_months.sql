SELECT (100 * (2000 + n // 12) + n % 12 + 1)::INTEGER AS year_month FROM range(300) AS months(n)
