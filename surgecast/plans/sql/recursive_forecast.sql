-- uses: recursion_state, usable_models
WITH starts AS (
    SELECT * FROM recursion_state JOIN usable_models ON model_set = 'production' AND horizon = 0)
SELECT geocode, disease, step, week AS semana, log_pred, exp(log_pred) - 1 AS casos_pred
FROM (${recursion_steps})
