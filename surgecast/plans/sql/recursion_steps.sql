-- Four steps from each row of `starts`, a recursion state with a model_id.
WITH RECURSIVE walk AS (
    SELECT *, 0 AS step, semana AS week FROM starts
    UNION ALL
    SELECT * EXCLUDE (sem_seno, sem_cos, log_lag1, log_lag2, log_lag3, log_lag4, log_lag5, log_lag6,
                      log_lag7, log_lag8, media_mov_4sem, media_mov_8sem, output)
             REPLACE (list_append(history, output) AS history)
    FROM (
        WITH inputs AS (
            SELECT *, if(week % 26 = 0, 0, sin(2 * pi() * week / 52)) AS sem_seno,
                   if(week % 26 = 13, 0, cos(2 * pi() * week / 52)) AS sem_cos,
                   history[-1] AS log_lag1, history[-2] AS log_lag2, history[-3] AS log_lag3,
                   history[-4] AS log_lag4, history[-5] AS log_lag5, history[-6] AS log_lag6,
                   history[-7] AS log_lag7, history[-8] AS log_lag8,
                   list_avg(history[-4:]) AS media_mov_4sem, list_avg(history[-8:]) AS media_mov_8sem
            FROM (SELECT * REPLACE (step + 1 AS step, if(week < 52, week + 1, 1) AS week)
                  FROM walk WHERE step < 4))
        SELECT * FROM (${model_outputs})))
SELECT geocode, disease, ano, semana, step, week, history[-1] AS log_pred FROM walk WHERE step > 0
