-- Aggregate columns over rows of the direct backtest.
count(*) AS n, count(*) FILTER (casos_real <= 0) AS n_zero,
CASE WHEN count(*) < 2 THEN NULL
     WHEN count(DISTINCT log_real) = 1 THEN if(bool_and(log_pred = log_real), 100, 0)
     ELSE 100 - 100 * avg((log_pred - log_real) ** 2) / var_pop(log_real) END AS r2_log,
CASE WHEN count(*) < 2 THEN NULL
     WHEN count(DISTINCT casos_real) = 1 THEN if(bool_and(casos_pred = casos_real), 100, 0)
     ELSE 100 - 100 * avg((casos_pred - casos_real) ** 2) / var_pop(casos_real) END AS r2_orig,
avg(abs(casos_pred - casos_real)) AS mae,
100 * avg(abs(casos_pred - casos_real) / casos_real) FILTER (casos_real > 0) AS mape
