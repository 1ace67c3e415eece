-- uses: clean_weeks
SELECT geocode, disease, ano, semana, lead(ano) OVER w AS next_ano,
       lead(semana) OVER w AS next_semana, sunday + 7 AS gap_start,
       ((lead(sunday) OVER w - sunday) // 7 - 1)::INT AS n_missing
FROM (
    SELECT *, make_date(ano, 1, 4) AS fourth,
           fourth - dayofweek(fourth)::INT + 7 * (semana - 1) AS sunday
    FROM clean_weeks)
WINDOW w AS (PARTITION BY geocode, disease ORDER BY ano, semana)
QUALIFY n_missing > 0
