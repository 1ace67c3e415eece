-- Each row of `inputs`, which has a model_id and that model's features, with the model's output.
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS input_no, input, model_id, base_score,
           [by_name[name]::FLOAT FOR name IN features] AS x
    FROM (SELECT input, model_id, json_transform(to_json(input), '"MAP(VARCHAR, DOUBLE)"') AS by_name
          FROM inputs AS input)
    JOIN saved_models USING (model_id)),
depth0 AS (
    SELECT input_no, x, split_feature, threshold, yes_child, no_child, leaf_value, 1 AS node
    FROM vectors JOIN model_trees USING (model_id)),
depth1 AS (SELECT * REPLACE (${next_node} AS node) FROM depth0),
depth2 AS (SELECT * REPLACE (${next_node} AS node) FROM depth1),
depth3 AS (SELECT * REPLACE (${next_node} AS node) FROM depth2),
sums AS (SELECT input_no, sum(leaf_value[${next_node}]) AS leaves FROM depth3 GROUP BY input_no)
SELECT input.*, base_score + leaves AS output FROM vectors JOIN sums USING (input_no)
