-- uses: parsed_records
SELECT geocode, disease, ano, semana, record_id, casos, tempmed, umidmed, p_rt1, rt, nivel
FROM parsed_records
WHERE ano >= 2016 AND casos >= 0
