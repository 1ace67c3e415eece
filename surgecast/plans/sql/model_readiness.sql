-- uses: model_states
SELECT model_set, horizon,
       CASE WHEN model_id IS NULL THEN 'absent' WHEN loads THEN 'ok' ELSE 'damaged' END AS load_state,
       coalesce(n_found, 0) AS n_found, len(features)::INT AS n_features,
       count(*) FILTER (loads) OVER (PARTITION BY model_set) = 4 AS set_ready
FROM (SELECT DISTINCT model_set, unnest([1, 2, 3, 4]) AS horizon FROM saved_models)
LEFT JOIN model_states USING (model_set, horizon)
