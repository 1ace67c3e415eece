-- uses: winning_records, clean_weeks, features_as_of
WITH steps AS (
    SELECT geocode, disease, 'watch' AS step FROM watch_list
    UNION ALL BY NAME
    SELECT DISTINCT geocode, disease, 'record' AS step, record_id FROM alert_records
    UNION ALL BY NAME
    SELECT geocode, disease, 'week' AS step FROM winning_records
    UNION ALL BY NAME
    SELECT geocode, disease, 'clean' AS step, ano, semana, tempmed, umidmed FROM clean_weeks
    UNION ALL BY NAME
    SELECT geocode, disease, 'complete' AS step, ano, semana FROM features_as_of)
SELECT geocode, disease, bool_or(step = 'watch') AS watched,
       count(*) FILTER (step = 'record') AS n_records, count(*) FILTER (step = 'week') AS n_weeks,
       count(*) FILTER (step = 'clean') AS n_clean,
       count(*) FILTER (step = 'complete') AS n_complete,
       max(ano * 100 + semana) FILTER (step = 'clean') AS last_clean,
       max(ano * 100 + semana) FILTER (step = 'complete') AS last_complete,
       CASE WHEN n_records = 0 THEN 'no_records'
            WHEN n_clean = 0 THEN 'no_cases'
            WHEN n_clean < 8 THEN 'too_short'
            WHEN count(tempmed) = 0 OR count(umidmed) = 0 THEN 'no_climate'
            WHEN n_complete = 0 THEN 'no_indicators'
            WHEN last_complete < last_clean THEN 'behind'
            ELSE 'ready' END AS readiness
FROM steps
GROUP BY geocode, disease
