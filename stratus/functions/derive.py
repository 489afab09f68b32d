"""Measures derived from one observation's readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comfort tiers, tried in order, first match wins: label, inclusive
# temperature range in °C, inclusive humidity range in %, and the wind speed
# in m/s that must not be reached.
COMFORT_TIERS = [
    ("Very Comfortable", (18, 24), (40, 60), 5.5),
    ("Comfortable", (15, 28), (30, 70), 8),
]
# Tier of every row no tier matches, including rows with a null or NaN input.
COMFORT_FALLBACK = "Less Comfortable"
COMFORT_LABELS = [label for label, *_ in COMFORT_TIERS] + [COMFORT_FALLBACK]


def comfort_index(temperature: str = "temperature", humidity: str = "humidity",
                  wind_speed: str = "wind_speed", tiers=COMFORT_TIERS,
                  fallback: str = COMFORT_FALLBACK) -> Column:
    """Comfort tier of a reading; never null."""
    t, h, w = F.col(temperature), F.col(humidity), F.col(wind_speed)
    expr = None
    for label, (t_lo, t_hi), (h_lo, h_hi), w_below in tiers:
        matches = t.between(t_lo, t_hi) & h.between(h_lo, h_hi) & (w < w_below)
        expr = F.when(matches, label) if expr is None else expr.when(matches, label)
    return expr.otherwise(fallback)


def daylight_hours(sunrise: str = "sunrise", sunset: str = "sunset") -> Column:
    """Hours from sunrise to sunset, unrounded; negative when sunset comes first."""
    seconds = F.unix_seconds(F.col(sunset)) - F.unix_seconds(F.col(sunrise))
    return seconds / F.lit(3600.0)
