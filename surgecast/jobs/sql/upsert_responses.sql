-- uses: parsed_records, stream_upsert_responses
WITH merged AS (
    SELECT geocode, disease, ano, semana, stored, pulled,
           CASE WHEN pulled.pulled_at IS NULL THEN 'untouched'
                WHEN stored.pulled_at IS NULL THEN 'inserted'
                WHEN pulled.pulled_at >= stored.pulled_at THEN 'updated'
                ELSE 'stale' END AS outcome,
           outcome IN ('inserted', 'updated') AS replaced
    FROM parsed_records AS stored
    FULL JOIN stream_upsert_responses AS pulled USING (geocode, disease, ano, semana))
SELECT geocode, disease, ano, semana, if(replaced, pulled.pulled_at, stored.pulled_at) AS pulled_at,
       if(replaced, pulled.casos, stored.casos) AS casos,
       if(replaced, pulled.tempmed, stored.tempmed) AS tempmed,
       if(replaced, pulled.umidmed, stored.umidmed) AS umidmed,
       if(replaced, pulled.rt, stored.rt) AS rt, outcome
FROM merged
