-- uses: features_as_of
WITH dated_records AS (
    SELECT * FROM (${dated_records}) WHERE pulled_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
versions AS (
    SELECT 'old' AS version, * FROM (${features_of_records})
    UNION ALL
    SELECT 'new', * FROM features_as_of),
spreads AS (
    SELECT geocode, disease, ano, semana, feature, max(x) - min(x) AS spread,
           max(casos) FILTER (version = 'old') AS old_casos,
           max(casos) FILTER (version = 'new') AS new_casos
    FROM (UNPIVOT versions ON COLUMNS(* EXCLUDE (version, geocode, disease, ano, semana, casos))
          INTO NAME feature VALUE x)
    GROUP BY ALL)
SELECT geocode, disease, ano, semana,
       CASE WHEN old_casos IS NULL THEN 'insert' WHEN new_casos IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       nullif(count(*) FILTER (spread > 1e-9), 0)::INT AS n_changed, old_casos, new_casos
FROM spreads
GROUP BY geocode, disease, ano, semana, old_casos, new_casos
HAVING change_type <> 'update' OR n_changed > 0
