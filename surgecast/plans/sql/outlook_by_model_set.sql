-- uses: base_rows, usable_models
WITH inputs AS (SELECT * FROM base_rows JOIN usable_models ON horizon = 4),
graded AS (
    SELECT geocode, disease, model_set,
           floor(exp(greatest(output + log_lag1, 0)) - 1)::BIGINT AS casos_pred,
           ${risk_level} AS status
    FROM (${model_outputs})),
wanted AS (SELECT DISTINCT geocode, disease, model_set FROM watch_list, saved_models)
SELECT geocode, disease, model_set, coalesce(casos_pred, 0) AS casos_pred,
       status IS NOT NULL AS has_forecast, coalesce(status, 'ESTÁVEL') AS risk_status,
       status <> max(status) FILTER (model_set = 'production') OVER (
           PARTITION BY geocode, disease) AS differs
FROM wanted LEFT JOIN graded USING (geocode, disease, model_set)
