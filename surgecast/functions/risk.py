"""Risk levels based on weekly case counts."""

from pyspark.sql import Column
from pyspark.sql.functions import when

STABLE = "ESTÁVEL"
ATTENTION = "ATENÇÃO"
ALERT = "ALERTA"
CRISIS = "CRISE"

# Minimum weekly case count for each level above STABLE.
RISK_THRESHOLDS = {ATTENTION: 50, ALERT: 150, CRISIS: 400}


def risk_status(cases: Column) -> Column:
    """Return the risk level for ``cases``, or null if ``cases`` is null."""
    return (
        when(cases < RISK_THRESHOLDS[ATTENTION], STABLE)
        .when(cases < RISK_THRESHOLDS[ALERT], ATTENTION)
        .when(cases < RISK_THRESHOLDS[CRISIS], ALERT)
        .when(cases.isNotNull(), CRISIS)
    )
