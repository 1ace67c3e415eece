-- uses: later_weeks
SELECT geocode, disease, ano, semana, if(ano < 2023, 'train', 'test') AS fold,
       (count(*) FILTER (ano < 2023 AND target_ano >= 2023))::INT AS n_leaking
FROM later_weeks
GROUP BY ALL
