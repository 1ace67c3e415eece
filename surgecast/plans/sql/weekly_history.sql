-- uses: clean_weeks, impute_climate
SELECT geocode, disease, ano, semana, casos, ln(1 + casos) AS l, p_rt1, rt, nivel,
       filled.tempmed AS t, filled.umidmed AS u,
       CASE WHEN semana % 26 = 0 THEN 0 ELSE sin(2 * pi() * semana / 52) END AS sem_seno,
       CASE WHEN semana % 26 = 13 THEN 0 ELSE cos(2 * pi() * semana / 52) END AS sem_cos,
       row_number() OVER (PARTITION BY geocode, disease ORDER BY ano, semana) AS week_no
FROM clean_weeks JOIN impute_climate AS filled USING (geocode, disease, ano, semana)
