-- uses: direct_backtest
SELECT geocode, disease, target_ano, count(*)::INT AS n_weeks,
       first(target_semana ORDER BY casos_real DESC, target_semana) AS real_week,
       min(target_semana) FILTER (casos_pred >= highest - 1e-6) AS pred_week,
       pred_week - real_week AS weeks_late, max(casos_real) AS real_peak,
       max(casos_pred) AS pred_peak, pred_peak / nullif(real_peak, 0) AS height_ratio
FROM (SELECT *, max(casos_pred) OVER (PARTITION BY geocode, disease, target_ano) AS highest
      FROM direct_backtest WHERE horizon = 4)
GROUP BY geocode, disease, target_ano
