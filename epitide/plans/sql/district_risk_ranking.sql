-- uses: case_fact, geography_conformed
WITH burden AS (
    SELECT geo_code, g.region, count(*) FILTER (year = 2024) AS current_cases,
           count(*) FILTER (year = 2023) AS previous,
           count(*) AS total_cases, sum(is_severe) AS severe
    FROM case_fact JOIN geography_conformed AS g USING (geo_code)
    GROUP BY geo_code, g.region
), factors AS (
    SELECT *, ln(1 + current_cases) AS now, ln(1 + total_cases) AS ever,
           round_even(10000 * severe / total_cases, 0) / 100 AS rate
    FROM burden
), scored AS (
    SELECT geo_code, region, current_cases, total_cases,
           round_even(1000 * severe / total_cases, 0) / 10 AS severe_pct,
           if(previous > 0, round_even(10 * current_cases / previous, 0) / 10,
              if(current_cases > 0, 2, 0)) AS trend,
           round_even(round(10 * (
               50 * coalesce((now - min(now) OVER peers)
                    / nullif(max(now) OVER peers - min(now) OVER peers, 0), 0)
               + 30 * coalesce((ever - min(ever) OVER peers)
                    / nullif(max(ever) OVER peers - min(ever) OVER peers, 0), 0)
               + 20 * coalesce((rate - min(rate) OVER peers)
                    / nullif(max(rate) OVER peers - min(rate) OVER peers, 0), 0)
           ), 8), 0) / 10 AS score
    FROM factors
    WINDOW peers AS ()
)
SELECT *,
       CASE WHEN score >= 75 THEN 'Crítico' WHEN score >= 50 THEN 'Alto'
            WHEN score >= 25 THEN 'Medio' ELSE 'Bajo' END AS risk_level,
       (row_number() OVER (ORDER BY score DESC, geo_code))::INTEGER AS risk_rank,
       (row_number() OVER (PARTITION BY region ORDER BY score DESC, geo_code))::INTEGER
           AS rank_in_region
FROM scored
