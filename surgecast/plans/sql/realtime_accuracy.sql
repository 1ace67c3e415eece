-- uses: dated_forecasts, clean_weeks
WITH calendar AS (
    -- Every Wednesday, numbered within its year and through all years.
    SELECT year(day)::INT AS ano, row_number() OVER (PARTITION BY year(day) ORDER BY day) AS semana,
           row_number() OVER (ORDER BY day) AS serial
    FROM generate_series(DATE '2014-01-01', DATE '2040-01-01', INTERVAL 7 DAY) AS days(day)),
issued AS (
    SELECT f.* EXCLUDE (ano, semana), later.ano, later.semana
    FROM dated_forecasts AS f
    JOIN calendar AS opening ON opening.ano = base_ano AND opening.semana = 1
    JOIN calendar AS later ON later.serial = opening.serial + base_semana - 1 + horizon),
first_pulls AS (
    SELECT geocode, disease, ano, semana, min(epoch_us(pulled_at)) AS first_pull
    FROM (SELECT *, casos_est AS text FROM dated_records)
    WHERE (${number_in_text}) >= 0
    GROUP BY ALL)
SELECT run_date, horizon, already_known, ${error_measures},
       avg(abs(casos_now - casos_real)) AS mae_naive, avg(casos_real - casos_pred) AS bias
FROM (SELECT *, casos AS casos_real, ln(1 + casos) AS log_real,
             first_pull < epoch_us(strptime(run_date, '%Y%m%d')) AS already_known
      FROM issued
      JOIN clean_weeks USING (geocode, disease, ano, semana)
      JOIN first_pulls USING (geocode, disease, ano, semana))
GROUP BY run_date, horizon, already_known
