-- uses: features_target, split_with_fallback, holdout_residuals, recursive_forecast
WITH points AS (
    SELECT * FROM features_target JOIN split_with_fallback USING (geocode, disease, ano, semana)),
ahead AS (
    SELECT * FROM recursive_forecast
    JOIN (SELECT geocode, disease, max(pos) AS n, arg_max(log_casos, pos) AS last_value
          FROM points GROUP BY ALL) USING (geocode, disease))
SELECT geocode, disease, fold AS line, pos AS ord, log_casos AS log_value FROM points
UNION ALL
SELECT geocode, disease, 'predicted', pos, log_pred
FROM points JOIN holdout_residuals USING (geocode, disease, ano, semana)
UNION ALL
SELECT geocode, disease, 'future', n, last_value FROM ahead WHERE step = 1
UNION ALL
SELECT geocode, disease, 'future', n + step, log_pred FROM ahead
