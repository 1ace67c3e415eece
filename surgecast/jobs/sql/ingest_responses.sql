-- uses: judged_responses
WITH listed AS (
    SELECT response_id, geocode, disease, pulled_at, case_source, unnest(objects) AS o,
           unnest(weeks) AS week, generate_subscripts(objects, 1) AS listed_at
    FROM judged_responses
    WHERE verdict = 'ok')
SELECT response_id, geocode, disease, week // 100 AS ano, week % 100 AS semana, pulled_at,
       v[1] AS casos, v[2] AS tempmed, v[3] AS tempmin, v[4] AS tempmax, v[5] AS umidmed,
       v[6] AS umidmin, v[7] AS umidmax, v[8] AS p_rt1, v[9] AS rt, v[10] AS nivel
FROM (
    SELECT *, [${number_in_text} FOR text IN [o ->> name FOR name IN [case_source,
        'tempmed', 'tempmin', 'tempmax', 'umidmed', 'umidmin', 'umidmax', 'p_rt1', 'Rt', 'nivel']]] AS v
    FROM listed)
QUALIFY row_number() OVER (PARTITION BY response_id, week ORDER BY listed_at DESC) = 1
