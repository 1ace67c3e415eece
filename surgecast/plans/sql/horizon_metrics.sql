-- uses: direct_backtest
WITH no_change AS (
    SELECT * REPLACE (casos_now AS casos_pred, ln(1 + casos_now) AS log_pred) FROM direct_backtest)
SELECT model.*, naive.r2_log AS r2_log_naive, naive.mae AS mae_naive
FROM (SELECT horizon, ${error_measures} FROM direct_backtest GROUP BY horizon) AS model
JOIN (SELECT horizon, ${error_measures} FROM no_change GROUP BY horizon) AS naive USING (horizon)
