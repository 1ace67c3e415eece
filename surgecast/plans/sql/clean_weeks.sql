-- uses: parsed_records
SELECT * EXCLUDE (record_id, pulled_at) FROM parsed_records WHERE ano >= 2016 AND casos >= 0
