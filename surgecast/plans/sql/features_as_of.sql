-- uses: weekly_history
SELECT geocode, disease, ano, semana, casos, sem_seno, sem_cos,
       l AS log_lag1, lag(l, 1) OVER w AS log_lag2, lag(l, 2) OVER w AS log_lag3,
       lag(l, 3) OVER w AS log_lag4, lag(l, 4) OVER w AS log_lag5, lag(l, 5) OVER w AS log_lag6,
       lag(l, 6) OVER w AS log_lag7, lag(l, 7) OVER w AS log_lag8,
       avg(l) OVER (w ROWS 3 PRECEDING) AS media_mov_4sem,
       avg(l) OVER (w ROWS 7 PRECEDING) AS media_mov_8sem,
       t AS temp_atual, lag(t, 1) OVER w AS temp_lag2, lag(t, 3) OVER w AS temp_lag4,
       avg(t) OVER (w ROWS 3 PRECEDING) AS temp_4sem,
       u AS umid_atual, lag(u, 1) OVER w AS umid_lag2, lag(u, 3) OVER w AS umid_lag4,
       p_rt1 AS p_rt1_lag1, rt AS rt_lag1, nivel AS nivel_lag1
FROM weekly_history
WINDOW w AS (PARTITION BY geocode, disease ORDER BY week_no)
QUALIFY log_lag8 + t + u + p_rt1 + rt + nivel IS NOT NULL
