-- uses: dated_records, winning_records
SELECT geocode, disease, ano, semana, record_id, pull_id, pulled_at, casos_est, municipio, n_versions
FROM winning_records
JOIN (SELECT geocode, disease, ano, semana, count(DISTINCT record_id) AS n_versions
      FROM dated_records GROUP BY ALL) USING (geocode, disease, ano, semana)
