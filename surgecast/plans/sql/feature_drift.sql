-- uses: features_as_of
WITH counts AS (
    SELECT disease, feature, if(abs(x) < 1e-12, 0, x)::FLOAT::DOUBLE AS x,
           count(*) FILTER (ano < 2023) AS early, count(*) FILTER (ano >= 2023) AS late
    FROM (UNPIVOT features_as_of ON COLUMNS(* EXCLUDE (geocode, disease, ano, semana, casos))
          INTO NAME feature VALUE x)
    GROUP BY ALL),
shares AS (
    SELECT *,
           sum(early) OVER (w ORDER BY x) / sum(early) OVER w
               - sum(late) OVER (w ORDER BY x) / sum(late) OVER w AS gap,
           min(x) FILTER (early > 0) OVER w AS lowest, max(x) FILTER (early > 0) OVER w AS highest
    FROM counts
    WINDOW w AS (PARTITION BY disease, feature))
SELECT disease, feature, sum(early)::BIGINT AS n_before, sum(late)::BIGINT AS n_after,
       sum(if(x BETWEEN lowest AND highest, 0, late))::BIGINT AS n_outside,
       sum(x * early) / sum(early) AS mean_before, sum(x * late) / sum(late) AS mean_after,
       max(abs(gap)) AS max_gap
FROM shares
GROUP BY ALL
HAVING n_before > 0 AND n_after > 0
