-- uses: features_as_of, later_weeks, usable_models
WITH inputs AS (
    SELECT * FROM features_as_of JOIN usable_models ON model_set = 'validation' AND horizon > 0
    WHERE ano >= 2023)
SELECT geocode, disease, ano, semana, horizon, target_ano, target_semana, casos_now, casos_real,
       log_real, output + later_weeks.log_lag1 AS log_pred, exp(log_pred) - 1 AS casos_pred
FROM later_weeks JOIN (${model_outputs}) USING (geocode, disease, ano, semana, horizon)
