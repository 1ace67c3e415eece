-- uses: retro_predictions
SELECT geocode, disease, ano, semana,
       (row_number() OVER (
           PARTITION BY geocode, disease ORDER BY ano DESC, semana DESC))::INT AS recency,
       semana || '/' || ano AS week_label, casos, predicao_casos,
       CASE WHEN recency > 26 THEN 52 WHEN recency > 12 THEN 26 WHEN recency > 4 THEN 12
            ELSE 4 END AS shortest_period,
       recency <= 6 AS in_audit
FROM retro_predictions
QUALIFY recency <= 52
