-- uses: weekly_history
SELECT geocode, disease, ano, semana, casos, l AS log_casos, sem_seno, sem_cos,
       lag(l, 1) OVER w AS log_lag1, lag(l, 2) OVER w AS log_lag2, lag(l, 3) OVER w AS log_lag3,
       lag(l, 4) OVER w AS log_lag4, lag(l, 5) OVER w AS log_lag5, lag(l, 6) OVER w AS log_lag6,
       lag(l, 7) OVER w AS log_lag7, lag(l, 8) OVER w AS log_lag8,
       avg(l) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS media_mov_4sem,
       avg(l) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS media_mov_8sem,
       lag(t, 2) OVER w AS temp_lag2, lag(t, 4) OVER w AS temp_lag4,
       avg(t) OVER (w ROWS BETWEEN 5 PRECEDING AND 2 PRECEDING) AS temp_4sem,
       lag(u, 2) OVER w AS umid_lag2, lag(u, 4) OVER w AS umid_lag4,
       lag(p_rt1) OVER w AS p_rt1_lag1, lag(rt) OVER w AS rt_lag1, lag(nivel) OVER w AS nivel_lag1
FROM weekly_history
WINDOW w AS (PARTITION BY geocode, disease ORDER BY week_no)
QUALIFY log_lag8 + t + u + p_rt1_lag1 + rt_lag1 + nivel_lag1 IS NOT NULL
