-- uses: ingest_responses
SELECT geocode, disease, ano, semana, response_id, pulled_at,
       casos, tempmed, umidmed, p_rt1, rt, nivel
FROM ingest_responses
QUALIFY row_number() OVER (
    PARTITION BY geocode, disease, ano, semana ORDER BY pulled_at DESC, response_id DESC) = 1
