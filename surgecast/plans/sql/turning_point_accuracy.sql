-- uses: clean_weeks, direct_backtest
WITH before_origin AS (
    SELECT geocode, disease, ano, semana,
           sign(casos - lag(casos, 4) OVER (
               PARTITION BY geocode, disease ORDER BY ano, semana)) AS prior_move
    FROM clean_weeks),
moves AS (
    SELECT *, sign(casos_real - casos_now) AS real_move, sign(casos_pred - casos_now) AS pred_move
    FROM direct_backtest JOIN before_origin USING (geocode, disease, ano, semana))
SELECT disease, horizon,
       CASE WHEN prior_move > 0 AND real_move > 0 THEN 'rising'
            WHEN prior_move < 0 AND real_move < 0 THEN 'falling'
            WHEN prior_move < 0 AND real_move > 0 THEN 'upturn'
            WHEN prior_move > 0 AND real_move < 0 THEN 'downturn'
            ELSE 'flat' END AS phase,
       count(*) AS n, count(*) FILTER (pred_move = real_move) AS n_right, n_right / n AS hit_rate
FROM moves
GROUP BY disease, horizon, phase
