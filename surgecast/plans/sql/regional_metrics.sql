-- uses: direct_backtest
SELECT disease, horizon, tier, state AS state_code, ${error_measures}
FROM (SELECT *, unnest(['state', 'total']) AS tier,
             unnest([coalesce(state_code, 'unknown'), 'all']) AS state
      FROM direct_backtest LEFT JOIN localities USING (geocode))
GROUP BY disease, horizon, tier, state
