-- uses: clean_weeks
SELECT geocode, disease, latest.ano, latest.semana, n_weeks, latest.casos, logs[-8:] AS history,
       CASE WHEN n_weeks >= 4 THEN list_avg(logs[-4:]) END AS media_mov_4sem,
       CASE WHEN n_weeks >= 8 THEN list_avg(logs[-8:]) END AS media_mov_8sem
FROM (
    SELECT geocode, disease, count(*) AS n_weeks, arg_max(week, ano * 100 + semana) AS latest,
           list(ln(1 + casos) ORDER BY ano, semana) AS logs
    FROM clean_weeks AS week
    GROUP BY geocode, disease)
