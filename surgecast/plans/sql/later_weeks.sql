-- uses: features_as_of, weekly_history
-- Each complete row that has four later weeks, beside each of these.
SELECT f.geocode, f.disease, f.ano, f.semana, f.log_lag1, f.casos AS casos_now, horizon,
       later.ano AS target_ano, later.semana AS target_semana,
       later.casos AS casos_real, later.l AS log_real
FROM (SELECT *, unnest([1, 2, 3, 4]) AS horizon FROM features_as_of) AS f
JOIN weekly_history AS own USING (geocode, disease, ano, semana)
JOIN weekly_history AS later
  ON later.geocode = f.geocode AND later.disease = f.disease
 AND later.week_no = own.week_no + horizon
QUALIFY count(*) OVER (PARTITION BY f.geocode, f.disease, f.ano, f.semana) = 4
