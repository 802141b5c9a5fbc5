"""Signals derived from measurements: air-quality category and extreme weather."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, isnan, least, lit, when

# US AQI categories from best to worst, and the inclusive upper bound of each except the last.
AQI_CATEGORIES = (
    "Good",
    "Moderate",
    "Unhealthy for Sensitive Groups",
    "Unhealthy",
    "Very Unhealthy",
)
AQI_UPPER_BOUNDS = (50, 100, 150, 200)
MODERATE_AQI_LIMIT = AQI_UPPER_BOUNDS[1]
WORST_AQI_CATEGORY = AQI_CATEGORIES[-1]

# US AQI levels and their concentration breakpoints in micrograms per cubic metre (EPA, 2012).
AQI_LEVELS = (0, 50, 100, 150, 200, 300, 400, 500)
AQI_BREAKPOINTS = {
    "pm2_5": (0, 12.0, 35.4, 55.4, 150.4, 250.4, 350.4, 500.4),
    "pm10": (0, 54, 154, 254, 354, 424, 504, 604),
}

# Decimal places to which each concentration is truncated before the breakpoint lookup.
_AQI_DECIMALS = {"pm2_5": 1, "pm10": 0}

# Inclusive thresholds for extreme weather.
HOT_THRESHOLD_C = 40
COLD_THRESHOLD_C = -20
WIND_THRESHOLD_KMH = 60


def aqi_category_index(aqi: Column) -> Column:
    """Return the index of an AQI value's category in `AQI_CATEGORIES`, or null for null input."""
    return sum((aqi > bound).cast("int") for bound in AQI_UPPER_BOUNDS)


def aqi_category(aqi: Column, fallback: str = WORST_AQI_CATEGORY) -> Column:
    """Return the category of an AQI value. Null and NaN map to `fallback`, by default the worst category."""
    return when(aqi.isNull() | isnan(aqi), fallback).otherwise(
        lit(list(AQI_CATEGORIES))[aqi_category_index(aqi)]
    )


def particulate_aqi(name: str) -> Column:
    """Compute the AQI from the `pm2_5` or `pm10` concentration column using the EPA method.

    The concentration is truncated, then the AQI is linearly interpolated between breakpoints and rounded half up.
    Each band after the first starts one concentration step and one AQI point above the previous band.
    """
    scale = 10 ** _AQI_DECIMALS[name]
    breakpoints = [
        (round(bound * scale), level)
        for bound, level in zip(AQI_BREAKPOINTS[name], AQI_LEVELS)
    ]
    scaled_conc = floor(least(col(name) * scale, lit(breakpoints[-1][0])))
    aqi = lit(None)
    for (conc_low, aqi_low), (conc_high, aqi_high) in pairwise(
        [(-1, -1), *breakpoints[1:]]
    ):
        aqi_offset = floor(
            (scaled_conc - conc_low - 1)
            * (aqi_high - aqi_low - 1)
            / (conc_high - conc_low - 1)
            + 0.5
        )
        aqi = when(scaled_conc > conc_low, aqi_low + 1 + aqi_offset).otherwise(aqi)
    return aqi


def is_extreme_weather(
    max_temp_c: Column, min_temp_c: Column, wind_kmh: Column
) -> Column:
    """Check whether the heat, cold or wind threshold is met. Returns null if none is met and any input is null."""
    return (
        (max_temp_c >= HOT_THRESHOLD_C)
        | (min_temp_c <= COLD_THRESHOLD_C)
        | (wind_kmh >= WIND_THRESHOLD_KMH)
    )
