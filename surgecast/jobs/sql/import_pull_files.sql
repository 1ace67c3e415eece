-- uses: judged_responses, dated_records
WITH listed AS (
    SELECT response_id, geocode, disease, pulled_at, case_source, unnest(objects) AS o,
           unnest(weeks) AS week, generate_subscripts(objects, 1)::INT AS array_pos
    FROM judged_responses
    WHERE verdict = 'ok'),
appended AS (
    SELECT *, (SELECT max(record_id) FROM alert_records)
              + row_number() OVER (ORDER BY response_id, array_pos) AS record_id,
           [${number_in_text} FOR text IN [o ->> name FOR name IN [
               case_source, 'casos', 'tempmed', 'umidmed', 'p_rt1', 'Rt', 'nivel']]] AS v
    FROM listed
    WHERE EXISTS (
        FROM watch_list AS w
        WHERE w.geocode = listed.geocode AND w.disease = listed.disease
          AND week BETWEEN coalesce(ey_start, 2016)::BIGINT * 100 + coalesce(ew_start, 1)
                       AND coalesce(ey_end, 2026)::BIGINT * 100 + coalesce(ew_end, 52))),
winners AS (
    SELECT arg_max(record_id, (pulled_at, record_id)) AS record_id
    FROM (SELECT geocode, disease, week, pulled_at, record_id FROM dated_records
          UNION ALL SELECT geocode, disease, week, pulled_at, record_id FROM appended)
    GROUP BY geocode, disease, week)
SELECT response_id, array_pos, record_id, geocode, disease, pulled_at, week // 100 AS ano,
       week % 100 AS semana, case_source, v[1] AS casos_est, v[2] AS casos, v[3] AS tempmed,
       v[4] AS umidmed, v[5] AS p_rt1, v[6] AS rt, v[7] AS nivel, o ->> 'municipio' AS municipio,
       record_id IN (FROM winners) AS is_current
FROM appended
