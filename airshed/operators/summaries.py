"""Build daily summaries and classified snapshots from Silver readings for reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from airshed.functions.exact import rounded_max, rounded_mean, rounded_min, rounded_sum
from airshed.functions.signals import (
    WORST_AQI_CATEGORY,
    aqi_category,
    is_extreme_weather,
)
from airshed.functions.values import nan_as_null
from airshed.schemas import CITY, CITY_DAY

SNAPSHOT_MEASUREMENTS = (
    "temperature_c",
    "humidity_pct",
    "wind_speed_kmh",
    "precipitation_mm",
    "us_aqi",
)
SIGNALS = ("aqi_category", "extreme_weather_flag")
SNAPSHOT_COLUMNS = (*CITY, *SNAPSHOT_MEASUREMENTS, *SIGNALS)


def aggregate_daily_measurements(
    readings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute rounded means, min/max temperature, total precipitation and reading count per city, country and date."""
    return readings.groupBy(*CITY_DAY, *by).agg(
        rounded_mean("temperature_c", 1).alias("avg_temp_c"),
        rounded_max("temperature_c", 1).alias("max_temp_c"),
        rounded_min("temperature_c", 1).alias("min_temp_c"),
        rounded_mean("humidity_pct", 1).alias("avg_humidity_pct"),
        rounded_mean("wind_speed_kmh", 1).alias("avg_wind_speed_kmh"),
        rounded_sum("precipitation_mm", 1).alias("total_precipitation_mm"),
        rounded_mean("us_aqi", 0).alias("avg_us_aqi"),
        count("*").alias("reading_count"),
    )


def summarise_days(
    readings: DataFrame, missing_aqi: str = WORST_AQI_CATEGORY, by: Sequence[str] = ()
) -> DataFrame:
    """Build the Gold daily aggregates, deriving the AQI category and extreme-weather flag from the rounded values.

    Days without an AQI get the category `missing_aqi`. The extreme-weather flag is null if an input is
    missing and none of the others is extreme. `by` lists additional grouping columns.
    """
    is_extreme = is_extreme_weather(
        col("max_temp_c"), col("min_temp_c"), col("avg_wind_speed_kmh")
    )
    return aggregate_daily_measurements(readings, by).withColumns(
        {
            "aqi_category": aqi_category(col("avg_us_aqi"), missing_aqi),
            "extreme_weather_flag": is_extreme,
        }
    )


def classify_readings(readings: DataFrame) -> DataFrame:
    """Add the AQI category and extreme-weather flag from unrounded values. Missing values do not count as extreme."""
    temperature = nan_as_null("temperature_c")
    is_extreme = is_extreme_weather(
        temperature, temperature, nan_as_null("wind_speed_kmh")
    )
    return readings.withColumns(
        {
            "aqi_category": aqi_category(col("us_aqi")),
            "extreme_weather_flag": coalesce(is_extreme, lit(False)),
        }
    )
