-- uses: features_target, split_with_fallback, usable_models
WITH inputs AS (
    SELECT * FROM features_target JOIN split_with_fallback USING (geocode, disease, ano, semana)
    JOIN usable_models ON model_set = 'validation' AND horizon = 0
    WHERE fold = 'test')
SELECT geocode, disease, ano, semana, casos, output AS log_pred, exp(output) - 1 AS casos_pred,
       casos - casos_pred AS residual, if(residual > 0, 'under', 'over') AS side
FROM (${model_outputs})
