-- uses: features_target
SELECT geocode, disease, ano, semana, pos, if(k >= 10, 'year', 'share') AS split_rule,
       if(pos <= if(k >= 10, n - k, 4 * n // 5), 'train', 'test') AS fold
FROM (
    SELECT *, (row_number() OVER (series ORDER BY ano, semana))::INT AS pos,
           count(*) OVER series AS n, count(*) FILTER (ano >= 2023) OVER series AS k
    FROM features_target
    WINDOW series AS (PARTITION BY geocode, disease))
