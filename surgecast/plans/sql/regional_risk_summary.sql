-- uses: outlook_run
WITH tiers AS (
    SELECT disease, has_forecast, risk_status, casos_pred, population,
           unnest(['region', 'state', 'total']) AS tier,
           coalesce(unnest([state_code, state_code, 'all']), 'unknown') AS state_code,
           coalesce(unnest([health_region, 'all', 'all']), 'unknown') AS health_region
    FROM outlook_run LEFT JOIN localities USING (geocode))
SELECT disease, tier, state_code, health_region, count(*) AS n_series,
       count(*) FILTER (NOT has_forecast) AS n_silent,
       count(*) FILTER (has_forecast AND risk_status = 'ESTÁVEL') AS n_estavel,
       count(*) FILTER (risk_status = 'ATENÇÃO') AS n_atencao,
       count(*) FILTER (risk_status = 'ALERTA') AS n_alerta,
       count(*) FILTER (risk_status = 'CRISE') AS n_crise, sum(casos_pred)::BIGINT AS casos_pred,
       1e5 * sum(casos_pred) FILTER (has_forecast AND population > 0)
           / sum(population) FILTER (has_forecast AND population > 0) AS per_100k
FROM tiers
GROUP BY ALL
