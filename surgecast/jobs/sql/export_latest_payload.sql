-- uses: features_as_of
SELECT geocode, disease, geocode || '-B01' AS localidade_id, r[1].semana AS semana_epidemiologica,
       r[1].ano AS ano, r[1].rt_lag1 AS rt_lag1, trunc(r[1].nivel_lag1)::BIGINT AS nivel_lag1,
       r[1].p_rt1_lag1 AS p_rt1_lag1, c[1] AS casos_lag1, c[2] AS casos_lag2, c[3] AS casos_lag3,
       c[4] AS casos_lag4, c[5] AS casos_lag5, c[6] AS casos_lag6, c[7] AS casos_lag7,
       c[8] AS casos_lag8, r[1].temp_atual AS temp_atual, r[2].temp_atual AS temp_lag2,
       r[4].temp_atual AS temp_lag4, r[1].temp_4sem AS temp_4sem, r[1].umid_atual AS umid_atual,
       r[2].umid_atual AS umid_lag2, r[4].umid_atual AS umid_lag4
FROM (
    SELECT geocode, disease, list(f ORDER BY ano DESC, semana DESC) AS r,
           list(trunc(casos)::BIGINT ORDER BY ano DESC, semana DESC) AS c
    FROM features_as_of AS f
    GROUP BY geocode, disease
    HAVING count(*) >= 8)
