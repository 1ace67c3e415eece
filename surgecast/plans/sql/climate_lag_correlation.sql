-- uses: weekly_history
WITH readings AS (
    SELECT *, unnest(['tempmed', 'umidmed']) AS driver, unnest([t, u]) AS reading
    FROM (SELECT *, unnest(range(9))::INT AS lag_rows FROM weekly_history)),
pairs AS (
    SELECT disease, driver, lag_rows, l - lag(l) OVER w AS y, lag(reading, lag_rows) OVER w AS x
    FROM readings
    WINDOW w AS (PARTITION BY geocode, disease, driver, lag_rows ORDER BY week_no))
SELECT disease, driver, lag_rows, count(x + y) AS n_pairs,
       CASE WHEN regr_sxx(y, x) > 1e-20 AND regr_syy(y, x) > 1e-20
            THEN corr(y, x) END AS correlation
FROM pairs
GROUP BY ALL
