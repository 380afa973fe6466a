-- uses: locality_cases
SELECT locality_code, count(*) AS estimated_cases, (sum(count(*)) OVER ())::BIGINT AS total_cases
FROM locality_cases
GROUP BY locality_code
QUALIFY 1000 * estimated_cases >= total_cases
