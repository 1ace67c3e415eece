-- uses: direct_forecast, base_rows
SELECT coalesce(state_code, 'unknown') AS state_code, disease,
       (row_number() OVER (PARTITION BY coalesce(state_code, 'unknown'), disease
                           ORDER BY casos_pred DESC, geocode))::INT AS place,
       geocode, municipio, week_label, casos AS casos_now, casos_pred, ${risk_level} AS risk_status
FROM direct_forecast JOIN base_rows USING (geocode, disease) LEFT JOIN localities USING (geocode)
WHERE horizon = 4
QUALIFY place <= 10
