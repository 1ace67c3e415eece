-- uses: model_states, features_as_of, features_target
WITH inputs AS (
    SELECT f.*, model_id FROM features_as_of AS f JOIN model_states ON loads AND horizon <> 0
    UNION ALL BY NAME
    SELECT f.*, model_id FROM features_target AS f JOIN model_states ON loads AND horizon = 0),
outputs AS (
    SELECT model_id, count(*) AS n, avg(output) AS mean_output, min(output) AS min_output,
           max(output) AS max_output
    FROM (${model_outputs})
    GROUP BY model_id),
sizes AS (SELECT model_id, sum(len(cover))::BIGINT AS n_nodes FROM model_trees GROUP BY model_id)
SELECT model_set, horizon, n_found AS n_trees, n_nodes,
       array_to_string(features, ',') AS feature_order, coalesce(n, 0) AS n_rows,
       mean_output, min_output, max_output
FROM model_states JOIN sizes USING (model_id) LEFT JOIN outputs USING (model_id)
WHERE loads
