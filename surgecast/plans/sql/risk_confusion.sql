-- uses: direct_backtest
SELECT disease, horizon, levels[1] AS real_status, levels[2] AS pred_status, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY disease, horizon, levels[1]) AS share_of_real
FROM (SELECT disease, horizon, [${risk_level} FOR casos_pred IN pair] AS levels
      FROM (SELECT disease, horizon, [casos_real, casos_pred] AS pair FROM direct_backtest))
GROUP BY disease, horizon, levels
