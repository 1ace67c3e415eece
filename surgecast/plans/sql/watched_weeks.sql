-- uses: clean_weeks
SELECT watch_id, geocode, disease, ano, semana, casos
FROM watch_list JOIN clean_weeks USING (geocode, disease)
WHERE ano * 100 + semana BETWEEN coalesce(ey_start, 2016)::BIGINT * 100 + coalesce(ew_start, 1)
                             AND coalesce(ey_end, 2026)::BIGINT * 100 + coalesce(ew_end, 52)
