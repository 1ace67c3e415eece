-- uses: recursion_starts, usable_models, direct_backtest
WITH starts AS (
    SELECT * FROM recursion_starts JOIN usable_models ON model_set = 'validation' AND horizon = 0
    WHERE ano >= 2023),
steps AS (
    SELECT geocode, disease, ano, semana, step AS horizon, log_pred AS log_step
    FROM (${recursion_steps}))
SELECT disease, horizon, count(*) AS n,
       count(*) FILTER (abs(log_step - log_real) < abs(log_pred - log_real)) AS n_recursive_better,
       avg(abs(exp(log_step) - 1 - casos_real)) AS mae_recursive,
       avg(abs(casos_pred - casos_real)) AS mae_direct,
       sqrt(avg((log_step - log_real) ** 2)) AS rmse_log_recursive,
       sqrt(avg((log_pred - log_real) ** 2)) AS rmse_log_direct
FROM direct_backtest JOIN steps USING (geocode, disease, ano, semana, horizon)
GROUP BY ALL
