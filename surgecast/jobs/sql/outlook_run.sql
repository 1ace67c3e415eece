-- uses: direct_forecast
WITH graded AS (
    SELECT geocode, disease, municipio, coalesce(base_ano, 0) AS last_ano,
           coalesce(base_semana, 0) AS last_semana, coalesce(casos_pred, 0) AS casos_pred,
           horizon IS NOT NULL AS has_forecast, coalesce(${risk_level}, 'ESTÁVEL') AS risk_status
    FROM (SELECT DISTINCT geocode, disease FROM watch_list)
    LEFT JOIN (SELECT * FROM direct_forecast WHERE horizon = 4) USING (geocode, disease)
    LEFT JOIN localities USING (geocode))
SELECT * FROM graded LEFT JOIN risk_protocols USING (risk_status)
