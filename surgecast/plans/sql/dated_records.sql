SELECT *, week // 100 AS ano, week % 100 AS semana
FROM (SELECT *, ${week_in_text} AS week FROM alert_records)
WHERE week IS NOT NULL
