"""Column names shared across the library.

They follow the surveillance source, which reports in Portuguese: ``ano`` is the year, ``semana``
the epidemiological week and ``casos`` the number of cases.
"""

SERIES = ("geocode", "disease")
WEEK = ("ano", "semana")
SERIES_WEEK = (*SERIES, *WEEK)

# Mean, minimum and maximum temperature, then the same for relative humidity.
CLIMATE = ("tempmed", "tempmin", "tempmax", "umidmed", "umidmin", "umidmax")
# Probability that Rt exceeds 1, the reproduction number Rt, and the source's alert level.
INDICATORS = ("p_rt1", "rt", "nivel")
MEASURES = (*CLIMATE, *INDICATORS)
# Estimated and notified cases, in order of preference.
CASE_SOURCES = ("casos_est", "casos")
VALUE_COLUMNS = (*CASE_SOURCES, *MEASURES)

HORIZONS = (1, 2, 3, 4)
# The forecast horizon that determines the risk level.
HEADLINE_HORIZON = 4
# Sentinel horizon used as the key for the single recursive forecast model.
RECURSIVE_HORIZON = 0
