-- uses: usable_models
WITH requests AS (SELECT DISTINCT request_id, TRY_CAST(payload AS JSON) AS doc FROM forecast_requests),
fields AS (
    SELECT request_id, doc, unnest([
        'semana_epidemiologica', 'ano', 'Rt_lag1', 'nivel_lag1', 'p_rt1_lag1', 'casos_lag1',
        'casos_lag2', 'casos_lag3', 'casos_lag4', 'casos_lag5', 'casos_lag6', 'casos_lag7',
        'casos_lag8', 'temp_atual', 'temp_lag2', 'temp_lag4', 'temp_4sem', 'umid_atual',
        'umid_lag2', 'umid_lag4']) AS name, unnest(range(20)) AS field_no
    FROM requests),
numbers AS (
    SELECT request_id, list(${number_in_text} ORDER BY field_no) AS v
    FROM (SELECT *, if(name IN json_keys(doc), doc ->> name,
                       MAP {'Rt_lag1': '1.0', 'nivel_lag1': '2', 'p_rt1_lag1': '0.8'}[name]) AS text
          FROM fields)
    GROUP BY request_id),
payloads AS (
    SELECT request_id, v[1] AS semana_epidemiologica, v[3] AS rt_lag1, v[4] AS nivel_lag1,
           v[5] AS p_rt1_lag1, v[6] AS casos_lag1, v[7] AS casos_lag2, v[8] AS casos_lag3,
           v[9] AS casos_lag4, v[10] AS casos_lag5, v[11] AS casos_lag6, v[12] AS casos_lag7,
           v[13] AS casos_lag8, v[14] AS temp_atual, v[15] AS temp_lag2, v[16] AS temp_lag4,
           v[17] AS temp_4sem, v[18] AS umid_atual, v[19] AS umid_lag2, v[20] AS umid_lag4
    FROM numbers
    WHERE list_count(v) = 20 AND v[1] BETWEEN 1 AND 53 AND v[1] % 1 = 0 AND list_min(v[6:13]) >= 0),
inputs AS (
    SELECT * FROM (${payload_features})
    JOIN usable_models ON model_set = 'production' AND horizon > 0),
answers AS (
    SELECT request_id,
           list(floor(exp(greatest(output + log_lag1, 0)) - 1)::BIGINT ORDER BY horizon) AS cases,
           cases[4] AS casos_pred
    FROM (${model_outputs})
    GROUP BY request_id)
SELECT request_id, request_id IN (SELECT request_id FROM payloads) AS accepted,
       cases[1] AS casos_sem1, cases[2] AS casos_sem2, cases[3] AS casos_sem3,
       cases[4] AS casos_sem4, ${risk_level} AS risk_status
FROM requests LEFT JOIN answers USING (request_id)
