-- uses: dated_records
WITH estimates AS (
    SELECT DISTINCT geocode, disease, ano, semana, pulled_at, record_id, ${number_in_text} AS x
    FROM (SELECT *, casos_est AS text FROM dated_records)),
steps AS (
    SELECT *, abs(x - lag(x) OVER w) AS step, row_number() OVER w AS version
    FROM estimates
    WHERE x >= 0
    WINDOW w AS (PARTITION BY geocode, disease, ano, semana ORDER BY pulled_at, record_id))
SELECT geocode, disease, ano, semana, count(*) AS n_versions,
       count(*) FILTER (step > 0) AS n_changes, arg_min(x, version) AS first_casos,
       arg_max(x, version) AS last_casos, max(step) AS max_step,
       max(pulled_at) FILTER (step > 0) AS settled_at
FROM steps
GROUP BY ALL
HAVING n_changes > 0
