-- uses: outlook_run
SELECT geocode, disease, last_ano, last_semana, casos_pred, has_forecast, risk_status, newest_pull
FROM outlook_run
LEFT JOIN (SELECT geocode, disease, max(pulled_at) AS newest_pull FROM alert_records GROUP BY ALL)
    USING (geocode, disease)
