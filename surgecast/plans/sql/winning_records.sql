-- uses: dated_records
SELECT *
FROM dated_records
QUALIFY row_number() OVER (
    PARTITION BY geocode, disease, ano, semana ORDER BY pulled_at DESC, record_id DESC) = 1
