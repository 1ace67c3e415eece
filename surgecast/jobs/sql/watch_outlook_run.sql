-- uses: usable_models, watched_weeks
-- Each watch's records form a series of their own: its id takes the place of the geocode.
WITH dated_records AS (
    SELECT r.* REPLACE (watch_id AS geocode)
    FROM (${dated_records}) AS r JOIN watched_weeks USING (geocode, disease, ano, semana)),
features_as_of AS (${features_of_records}),
base_rows AS (${base_rows}),
forecast AS (SELECT geocode AS watch_id, * EXCLUDE (geocode, disease) FROM (${direct_forecast})),
graded AS (
    SELECT watch_id, geocode, disease, coalesce(${risk_level}, 'ESTÁVEL') AS risk_status,
           (SELECT count(*) FROM watched_weeks AS w WHERE w.watch_id = watch_list.watch_id) AS n_weeks
    FROM watch_list LEFT JOIN (SELECT * FROM forecast WHERE horizon = 4) USING (watch_id))
SELECT watch_id, horizon, geocode, disease, n_weeks, log_pred IS NOT NULL AS has_forecast,
       coalesce(base_ano, 0) AS base_ano, coalesce(base_semana, 0) AS base_semana, week_label,
       log_pred, coalesce(casos_pred, 0) AS casos_pred, risk_status, protocol
FROM (SELECT *, unnest([1, 2, 3, 4]) AS horizon FROM graded)
LEFT JOIN forecast USING (watch_id, horizon)
LEFT JOIN risk_protocols USING (risk_status)
