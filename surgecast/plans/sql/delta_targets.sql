-- uses: later_weeks
SELECT geocode, disease, ano, semana, log_lag1,
       max(log_real - log_lag1) FILTER (horizon = 1) AS target_sem1,
       max(log_real - log_lag1) FILTER (horizon = 2) AS target_sem2,
       max(log_real - log_lag1) FILTER (horizon = 3) AS target_sem3,
       max(log_real - log_lag1) FILTER (horizon = 4) AS target_sem4
FROM later_weeks
GROUP BY ALL
