-- uses: clean_weeks
WITH cells AS (
    SELECT geocode, disease, ano, semana, pos, unnest(range(1, 7)) AS slot,
           unnest([tempmed, tempmin, tempmax, umidmed, umidmin, umidmax]) AS x
    FROM (SELECT *, row_number() OVER (PARTITION BY geocode, disease ORDER BY ano, semana) AS pos
          FROM clean_weeks)),
neighbours AS (
    SELECT *,
           max(CASE WHEN x IS NOT NULL THEN {pos: pos, x: x} END) OVER (series ORDER BY pos) AS a,
           min(CASE WHEN x IS NOT NULL THEN {pos: pos, x: x} END)
               OVER (series ORDER BY pos DESC) AS b,
           avg(x) OVER series AS mean
    FROM cells
    WINDOW series AS (PARTITION BY geocode, disease, slot)),
filled AS (
    SELECT *, coalesce(x, a.x + (b.x - a.x) * (pos - a.pos) / (b.pos - a.pos), a.x, mean) AS y
    FROM neighbours)
SELECT geocode, disease, ano, semana,
       max(y) FILTER (slot = 1) AS tempmed, max(y) FILTER (slot = 2) AS tempmin,
       max(y) FILTER (slot = 3) AS tempmax, max(y) FILTER (slot = 4) AS umidmed,
       max(y) FILTER (slot = 5) AS umidmin, max(y) FILTER (slot = 6) AS umidmax,
       (count(y) - count(x))::INT AS n_filled
FROM filled
GROUP BY ALL
