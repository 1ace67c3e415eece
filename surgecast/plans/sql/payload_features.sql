-- Each row of `payloads` with the features that it does not carry by name.
SELECT *,
       if(semana_epidemiologica % 26 = 0, 0, sin(2 * pi() * semana_epidemiologica / 52)) AS sem_seno,
       if(semana_epidemiologica % 26 = 13, 0, cos(2 * pi() * semana_epidemiologica / 52)) AS sem_cos,
       ln(1 + casos_lag1) AS log_lag1, ln(1 + casos_lag2) AS log_lag2,
       ln(1 + casos_lag3) AS log_lag3, ln(1 + casos_lag4) AS log_lag4,
       ln(1 + casos_lag5) AS log_lag5, ln(1 + casos_lag6) AS log_lag6,
       ln(1 + casos_lag7) AS log_lag7, ln(1 + casos_lag8) AS log_lag8,
       (log_lag1 + log_lag2 + log_lag3 + log_lag4) / 4 AS media_mov_4sem,
       media_mov_4sem / 2 + (log_lag5 + log_lag6 + log_lag7 + log_lag8) / 8 AS media_mov_8sem
FROM payloads
