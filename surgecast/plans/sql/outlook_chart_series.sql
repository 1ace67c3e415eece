-- uses: recent_weeks, direct_forecast
SELECT geocode, disease, unnest(['actual', 'retro']) AS line, 1 - recency AS ord, week_label,
       unnest([casos, predicao_casos]) AS cases
FROM recent_weeks WHERE recency <= 26
UNION ALL
SELECT geocode, disease, 'projection', 0, week_label, casos FROM recent_weeks WHERE recency = 1
UNION ALL
SELECT geocode, disease, 'projection', horizon, week_label, casos_pred FROM direct_forecast
