WITH cells AS (
    SELECT disease, column_name, text, ${number_in_text} AS number,
           number IS NULL AND trim(text, ' ') <> '' AS is_junk,
           count(*) OVER (PARTITION BY disease, column_name, text) AS n_alike
    FROM (SELECT DISTINCT * FROM alert_records)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        casos_est, casos, tempmed, tempmin, tempmax, umidmed, umidmin, umidmax, p_rt1, rt, nivel)))
SELECT disease, column_name, count(*) - count(text) AS n_null,
       count(*) FILTER (trim(text, ' ') = '') AS n_blank, count(number) AS n_number,
       count(*) FILTER (is_junk) AS n_junk, count(*) FILTER (number < 0) AS n_negative,
       min(number) AS min_value, max(number) AS max_value,
       first(text ORDER BY n_alike DESC, text) FILTER (is_junk) AS top_junk
FROM cells
GROUP BY ALL
