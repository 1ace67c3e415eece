-- uses: response_objects
SELECT *, list_distinct(flatten([json_keys(o) FOR o IN objects])) AS present,
       CASE WHEN 'casos_est' IN present THEN 'casos_est'
            WHEN 'casos' IN present THEN 'casos' END AS case_source,
       [${week_in_text} FOR se IN [o ->> 'SE' FOR o IN objects]] AS weeks,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN objects IS NULL THEN 'bad_json'
            WHEN len(objects) = 0 THEN 'empty'
            WHEN list_count(weeks) < len(objects) THEN 'bad_week'
            WHEN case_source IS NULL THEN 'no_cases'
            ELSE 'ok' END AS verdict
FROM response_objects
