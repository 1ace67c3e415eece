-- uses: judged_responses, ingest_responses, response_forecasts
SELECT geocode, disease, response_id, verdict,
       (SELECT count(*) FROM ingest_responses AS w
        WHERE w.response_id = r.response_id AND ano >= 2016 AND casos >= 0) AS n_weeks,
       coalesce(base_ano, 0) AS last_ano, coalesce(base_semana, 0) AS last_semana,
       coalesce(casos_pred, 0) AS casos_pred, base_ano IS NOT NULL AS has_forecast,
       coalesce(${risk_level}, 'ESTÁVEL') AS risk_status
FROM judged_responses AS r LEFT JOIN response_forecasts USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY geocode, disease ORDER BY pulled_at DESC, response_id DESC) = 1
