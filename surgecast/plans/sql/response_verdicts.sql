-- uses: judged_responses
SELECT response_id, geocode, disease, verdict,
       CASE WHEN verdict <> 'http_error' THEN len(objects)::INT END AS n_objects
FROM judged_responses
