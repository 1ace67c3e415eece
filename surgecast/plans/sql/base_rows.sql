-- uses: features_as_of
SELECT * FROM features_as_of
QUALIFY row_number() OVER (PARTITION BY geocode, disease ORDER BY ano DESC, semana DESC) = 1
