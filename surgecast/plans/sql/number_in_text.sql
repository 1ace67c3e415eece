-- An expression: the number in `text`, or null.
CASE WHEN regexp_full_match(trim(text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND abs(TRY_CAST(text AS DOUBLE)) < 1e15
     THEN TRY_CAST(text AS DOUBLE) END
