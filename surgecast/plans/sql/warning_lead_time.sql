-- uses: weekly_history, direct_backtest
WITH onsets AS (
    SELECT geocode, disease, ano AS target_ano, semana AS target_semana, casos
    FROM weekly_history
    QUALIFY casos >= 150 AND week_no > 4 AND 150 > max(casos) OVER (
        PARTITION BY geocode, disease ORDER BY week_no ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))
SELECT geocode, disease, target_ano AS ano, target_semana AS semana, casos,
       count(*)::INT AS n_forecasts, (count(*) FILTER (casos_pred >= 150))::INT AS n_warnings,
       coalesce(max(horizon) FILTER (casos_pred >= 150), 0) AS lead_weeks
FROM onsets JOIN direct_backtest USING (geocode, disease, target_ano, target_semana)
GROUP BY ALL
