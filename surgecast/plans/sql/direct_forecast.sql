-- uses: base_rows, usable_models
WITH inputs AS (
    SELECT * FROM base_rows JOIN usable_models ON model_set = 'production' AND horizon > 0),
scored AS (
    SELECT *, ano AS base_ano, semana AS base_semana, least(semana, 52) + horizon AS reached
    FROM (${model_outputs}))
SELECT geocode, disease, horizon, base_ano, base_semana,
       if(reached > 52, base_ano + 1, base_ano) AS ano,
       if(reached > 52, reached - 52, reached) AS semana,
       semana || '/' || ano AS week_label,
       greatest(output + log_lag1, 0) AS log_pred, floor(exp(log_pred) - 1)::BIGINT AS casos_pred
FROM (SELECT * EXCLUDE (ano, semana) FROM scored)
