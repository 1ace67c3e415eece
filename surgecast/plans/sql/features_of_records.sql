-- The as-of features of `dated_records`, for statements that bring their own.
WITH winning_records AS (${winning_records}),
parsed_records AS (${parsed_records}),
clean_weeks AS (${clean_weeks}),
impute_climate AS (${impute_climate}),
weekly_history AS (${weekly_history})
${features_as_of}
