-- uses: features_as_of
SELECT geocode, disease, ano, semana, [x[name]::FLOAT FOR name IN features] AS feature_values
FROM (SELECT *, json_transform(to_json(f), '"MAP(VARCHAR, DOUBLE)"') AS x FROM features_as_of AS f)
JOIN saved_models ON model_set = 'no_climate' AND horizon = 1
