"""Weather condition of an hour, by ordered thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citylake.functions.columns import col

# Ordered weather rules: the first that holds names the hour.  Comparisons are
# strict, and a comparison with a null does not hold.
WEATHER_RULES = (
    ("prcp", ">", 3.0, "rain"),
    ("temp", ">", 25.0, "heatwave"),
    ("temp", "<", 0.0, "cold"),
    ("rhum", ">", 65.0, "humid"),
    ("rhum", "<", 25.0, "dry"),
    ("wspd", ">", 8.0, "stormy"),
)
DEFAULT_CONDITION = "moderate"
CONDITIONS = tuple(r[3] for r in WEATHER_RULES) + (DEFAULT_CONDITION,)


def classify_weather(
    temp="temp", rhum="rhum", prcp="prcp", wspd="wspd"
) -> Column:
    """One condition per row from its weather measures; all-null is moderate."""
    measures = {"temp": col(temp), "rhum": col(rhum), "prcp": col(prcp), "wspd": col(wspd)}
    expr = None
    for measure, op, threshold, label in WEATHER_RULES:
        c = measures[measure]
        test = (c > F.lit(threshold)) if op == ">" else (c < F.lit(threshold))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_CONDITION))
