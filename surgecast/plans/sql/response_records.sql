-- uses: judged_responses
SELECT response_id, listed_at, pulled_at, geocode, disease, case_source,
       o ->> case_source AS casos_est, o ->> 'SE' AS se, o ->> 'casos' AS casos,
       o ->> 'tempmed' AS tempmed, o ->> 'tempmin' AS tempmin, o ->> 'tempmax' AS tempmax,
       o ->> 'umidmed' AS umidmed, o ->> 'umidmin' AS umidmin, o ->> 'umidmax' AS umidmax,
       o ->> 'p_rt1' AS p_rt1, o ->> 'Rt' AS rt, o ->> 'nivel' AS nivel,
       o ->> 'data_iniSE' AS data_inise, o ->> 'Localidade_id' AS localidade_id,
       o ->> 'versao_modelo' AS versao_modelo, o ->> 'municipio' AS municipio
FROM (SELECT response_id, pulled_at, geocode, disease, case_source, unnest(objects) AS o,
             generate_subscripts(objects, 1)::INT - 1 AS listed_at
      FROM judged_responses WHERE verdict = 'ok')
