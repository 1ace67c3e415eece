SELECT *, n_found = n_trees AS loads
FROM (SELECT *, (SELECT count(*) FROM model_trees AS t WHERE t.model_id = m.model_id) AS n_found
      FROM saved_models AS m)
