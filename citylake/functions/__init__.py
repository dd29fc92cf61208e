"""Reusable column expressions."""

from citylake.functions.columns import (
    hour_floor,
    lenient_cast,
    lenient_float,
    lenient_int,
    month_name,
    ratio_half_up,
    timestamp_from_date_time,
    timestamp_from_parts,
    weekday_name,
    whole_seconds_between,
)
from citylake.functions.weather import CONDITIONS, classify_weather
