-- uses: winning_records
SELECT geocode, disease, ano, semana, record_id, pulled_at,
       v[1] AS casos, v[2] AS tempmed, v[3] AS tempmin, v[4] AS tempmax, v[5] AS umidmed,
       v[6] AS umidmin, v[7] AS umidmax, v[8] AS p_rt1, v[9] AS rt, v[10] AS nivel
FROM (
    SELECT *, [${number_in_text} FOR text IN [
        casos_est, tempmed, tempmin, tempmax, umidmed, umidmin, umidmax, p_rt1, rt, nivel]] AS v
    FROM winning_records)
