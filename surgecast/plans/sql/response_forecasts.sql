-- uses: ingest_responses, usable_models
-- The week+4 forecast from each response alone. The response id stands in for the series.
WITH clean_weeks AS (
    SELECT * REPLACE (response_id AS geocode) FROM ingest_responses WHERE ano >= 2016 AND casos >= 0),
impute_climate AS (${impute_climate}),
weekly_history AS (${weekly_history}),
features_as_of AS (${features_as_of}),
base_rows AS (${base_rows})
SELECT geocode AS response_id, base_ano, base_semana, casos_pred
FROM (${direct_forecast})
WHERE horizon = 4
