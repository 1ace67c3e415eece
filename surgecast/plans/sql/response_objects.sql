-- Each distinct response with the members of its body, if that is a JSON array of objects.
SELECT * EXCLUDE (members),
       CASE WHEN len([m FOR m IN members IF json_type(m) IS DISTINCT FROM 'OBJECT']) = 0
            THEN members END AS objects
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                   THEN TRY_CAST(body AS JSON)::JSON[] END AS members
    FROM (SELECT DISTINCT * FROM alert_responses))
