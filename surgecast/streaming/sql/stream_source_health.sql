-- uses: judged_responses
SELECT to_timestamp(floor(epoch(pulled_at) / 3600) * 3600) AS hour_start, count(*) AS n_responses,
       count(*) FILTER (verdict = 'ok') AS n_ok,
       count(*) FILTER (verdict = 'http_error') AS n_http_error,
       n_responses - n_ok - n_http_error AS n_bad_content,
       count(DISTINCT (geocode, disease)) FILTER (verdict <> 'ok') AS n_series_failed,
       CASE n_ok WHEN n_responses THEN 'stable' WHEN 0 THEN 'down' ELSE 'degraded' END AS health
FROM judged_responses
GROUP BY hour_start
