-- uses: judged_responses, response_forecasts
SELECT response_id, geocode, disease, pulled_at, casos_pred,
       lag(risk_status) OVER (
           PARTITION BY geocode, disease ORDER BY pulled_at, response_id) AS previous_status,
       risk_status, protocol
FROM (SELECT *, ${risk_level} AS risk_status FROM response_forecasts)
JOIN judged_responses USING (response_id)
LEFT JOIN risk_protocols USING (risk_status)
QUALIFY previous_status IS DISTINCT FROM risk_status
