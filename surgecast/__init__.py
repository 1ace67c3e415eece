"""Four-week outbreak forecasts for many localities and diseases, built on Spark."""
