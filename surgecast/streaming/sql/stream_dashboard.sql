-- uses: outlook_run, direct_forecast, recent_weeks, export_latest_payload
SELECT geocode, disease, last_ano, last_semana, has_forecast, risk_status, protocol,
       coalesce(future_labels, []) AS future_labels, coalesce(future_casos, []) AS future_casos,
       coalesce(past_labels, []) AS past_labels, coalesce(past_casos, []) AS past_casos,
       coalesce(past_pred, []) AS past_pred, coalesce(payload_values, []) AS payload_values
FROM outlook_run
LEFT JOIN (
    SELECT geocode, disease, list(week_label ORDER BY horizon) AS future_labels,
           list(casos_pred ORDER BY horizon) AS future_casos
    FROM direct_forecast GROUP BY ALL) USING (geocode, disease)
LEFT JOIN (
    SELECT geocode, disease, list(week_label ORDER BY recency DESC) AS past_labels,
           list(casos ORDER BY recency DESC) AS past_casos,
           list(predicao_casos ORDER BY recency DESC) AS past_pred
    FROM recent_weeks GROUP BY ALL) USING (geocode, disease)
LEFT JOIN (
    SELECT geocode, disease, [
        semana_epidemiologica, ano, rt_lag1, nivel_lag1, p_rt1_lag1, casos_lag1, casos_lag2,
        casos_lag3, casos_lag4, casos_lag5, casos_lag6, casos_lag7, casos_lag8, temp_atual,
        temp_lag2, temp_lag4, temp_4sem, umid_atual, umid_lag2, umid_lag4]::DOUBLE[] AS payload_values
    FROM export_latest_payload) USING (geocode, disease)
