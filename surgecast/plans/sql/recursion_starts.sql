-- uses: features_target
SELECT geocode, disease, ano, semana,
       list(log_casos) OVER (
           PARTITION BY geocode, disease ORDER BY ano, semana ROWS 7 PRECEDING) AS history,
       temp_lag2, temp_lag4, temp_4sem, umid_lag2, umid_lag4, p_rt1_lag1, rt_lag1, nivel_lag1
FROM features_target
QUALIFY len(history) = 8
