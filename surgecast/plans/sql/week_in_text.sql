-- An expression: the valid week key in `se` as a number, or null.
CASE WHEN regexp_full_match(trim(se, ' '), '[0-9]{6}')
      AND TRY_CAST(se AS INT) % 100 BETWEEN 1 AND 53
     THEN TRY_CAST(se AS INT) END
