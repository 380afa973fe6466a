WITH parsed AS (
    SELECT accident_id, trim(occurred_on, ' ') AS day, state_name,
           TRY_CAST(regexp_extract(deaths, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS d,
           TRY_CAST(regexp_extract(injured, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS i
    FROM (SELECT DISTINCT * FROM road_accidents)
)
SELECT accident_id,
       CASE WHEN contains(day, '0000') THEN NULL
            WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')
            WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%m/%d/%Y')
       END::DATE AS accident_date,
       nullif(upper(trim(state_name, ' ')), '') AS state_name,
       if(d >= 0, d, NULL) AS deaths, if(i >= 0, i, NULL) AS injured,
       deaths::BIGINT + injured AS casualties
FROM parsed
