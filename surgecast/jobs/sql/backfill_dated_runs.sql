-- uses: dated_forecasts
SELECT * EXCLUDE (casos_now) FROM dated_forecasts
