-- uses: direct_backtest
SELECT geocode, disease, horizon, ${error_measures},
       avg(abs(casos_now - casos_real)) AS mae_naive, avg(casos_real - casos_pred) AS bias,
       1 - mae / nullif(mae_naive, 0) AS skill
FROM direct_backtest
GROUP BY geocode, disease, horizon
