-- uses: export_latest_payload, base_rows
WITH payloads AS (SELECT * FROM export_latest_payload),
rebuilt AS (
    UNPIVOT (${payload_features}) ON COLUMNS(* EXCLUDE (geocode, disease, localidade_id))
    INTO NAME feature VALUE payload_value),
stored AS (
    UNPIVOT base_rows ON COLUMNS(* EXCLUDE (geocode, disease, ano, semana, casos))
    INTO NAME feature VALUE table_value)
SELECT geocode, disease, feature, table_value, payload_value
FROM stored JOIN rebuilt USING (geocode, disease, feature)
WHERE abs(table_value - payload_value) > 1e-9
