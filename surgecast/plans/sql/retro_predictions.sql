-- uses: features_as_of, usable_models
WITH inputs AS (
    SELECT * FROM features_as_of JOIN usable_models ON model_set = 'production' AND horizon = 1)
SELECT geocode, disease, ano, semana, casos,
       lag(exp(output + log_lag1) - 1) OVER (
           PARTITION BY geocode, disease ORDER BY ano, semana) AS raw_pred,
       coalesce(trunc(raw_pred), 0)::BIGINT AS predicao_casos
FROM (${model_outputs})
