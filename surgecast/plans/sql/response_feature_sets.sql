-- uses: judged_responses
SELECT response_id, case_source,
       concat_ws(',',
           'sem_seno,sem_cos,log_lag1,log_lag2,log_lag3,log_lag4,log_lag5,log_lag6,log_lag7',
           'log_lag8,media_mov_4sem,media_mov_8sem',
           CASE WHEN 'tempmed' IN present THEN 'temp_atual,temp_lag2,temp_lag4,temp_4sem' END,
           CASE WHEN 'umidmed' IN present THEN 'umid_atual,umid_lag2,umid_lag4' END,
           CASE WHEN 'p_rt1' IN present THEN 'p_rt1_lag1' END,
           CASE WHEN 'Rt' IN present THEN 'rt_lag1' END,
           CASE WHEN 'nivel' IN present THEN 'nivel_lag1' END) AS as_of_features,
       regexp_replace(as_of_features, '(temp|umid)_atual,', '', 'g') AS target_features,
       len(string_split(as_of_features, ',')) = 22 AS servable
FROM judged_responses
WHERE verdict = 'ok'
