"""Resampled, gap-filled and versioned time series from irregularly polled readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    sequence,
    struct,
    when,
)

from airshed.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    period_number,
    period_start,
    utc_date,
)
from airshed.functions.values import (
    FRESHNESS_LIMIT,
    any_of,
    all_finite,
    non_negative_or_null,
    plausible_or_null,
    all_plausible,
    all_not_null,
)
from airshed.operators.timeline import Timeline
from airshed.schemas import CITY, POSITION
from airshed.sources.storage import stage

_PARTICULATES = ("pm2_5", "pm10")


def compute_hourly_temperatures(silver: DataFrame) -> DataFrame:
    """Return each city's mean plausible `temperature_c` per UTC `hour`, numbered from the Unix epoch."""
    return (
        silver.filter(
            all_not_null(*CITY, "ingested_at") & all_plausible("temperature_c")
        )
        .groupBy(*CITY, period_number("ingested_at", HOUR).alias("hour"))
        .agg(avg("temperature_c").alias("temperature_c"))
    )


def compute_rolling_particulate_means(
    silver: DataFrame, min_hours: int = 18
) -> DataFrame:
    """Compute the rolling 24-hour mean of hourly particulate means at each polled hour.

    Hours are weighted equally. The mean is null unless at least `min_hours` hours have a value.
    """
    rolling_window = Window.partitionBy(*CITY).orderBy("hour").rangeBetween(-23, 0)
    rolling_columns = []
    for name in _PARTICULATES:
        hour_count = count(name).over(rolling_window)
        rolling_columns.append(hour_count.cast("int").alias(f"{name}_hours"))
        rolling_columns.append(
            when(hour_count >= min_hours, avg(name).over(rolling_window)).alias(
                f"{name}_24h"
            )
        )
    return (
        silver.filter(all_not_null(*CITY, "ingested_at"))
        .groupBy(*CITY, period_number("ingested_at", HOUR).alias("hour"))
        .agg(*(avg(non_negative_or_null(name)).alias(name) for name in _PARTICULATES))
        .select(
            *CITY, period_start(col("hour"), HOUR).alias("hour_start"), *rolling_columns
        )
    )


def _get_hourly_boundary_readings(silver: DataFrame) -> DataFrame:
    """Return the timestamp and temperature of each city's first and last reading per UTC hour.

    The last is null if the hour has only one distinct timestamp, to avoid duplicating the reading.
    """
    timestamp = col("ingested_at").alias("at")
    temperature = col("temperature_c")
    has_multiple_timestamps = col("last.at") > col("first.at")
    return (
        silver.filter(
            all_not_null(*CITY, "ingested_at") & all_plausible("temperature_c")
        )
        .groupBy(*CITY, period_number("ingested_at", HOUR))
        .agg(
            F.min(struct(timestamp, temperature)).alias("first"),
            F.max(struct(timestamp, (-temperature).alias("negated_c"))).alias("last"),
        )
        .select(
            *CITY,
            col("first.at").alias("first_at"),
            col("first.temperature_c").alias("first_c"),
            when(has_multiple_timestamps, col("last.at")).alias("last_at"),
            when(has_multiple_timestamps, -col("last.negated_c")).alias("last_c"),
        )
    )


def resample_hourly(
    silver: DataFrame, max_gap: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Resample temperatures to whole UTC hours, interpolating linearly between readings at most `max_gap` apart.

    Only an hour's first and last readings can be adjacent to an hour boundary, so the rest are
    dropped before the shuffle. For duplicate timestamps, the lowest temperature is used.
    """
    city_window = Window.partitionBy(*CITY).orderBy("first_at")
    lag_columns = {
        "before_at": coalesce(
            lag("last_at").over(city_window), lag("first_at").over(city_window)
        ),
        "before_c": coalesce(
            lag("last_c").over(city_window), lag("first_c").over(city_window)
        ),
    }
    hour = period_number("first_at", HOUR)
    gap_micros = micros_between("before_at", "first_at")
    grid_hours = when(
        gap_micros <= to_micros(max_gap),
        sequence(period_number("before_at", HOUR) + 1, hour),
    ).when(col("first_at") == period_start(hour, HOUR), array(hour))
    grid_at = period_start(col("grid_hour"), HOUR)
    weight = micros_between("before_at", grid_at) / gap_micros
    interpolated_temp = col("before_c") + (col("first_c") - col("before_c")) * weight
    is_interpolated = col("first_at") != grid_at
    return (
        _get_hourly_boundary_readings(silver)
        .withColumns(lag_columns)
        .withColumn("grid_hour", explode(grid_hours))
        .select(
            *CITY,
            grid_at.alias("grid_at"),
            when(is_interpolated, interpolated_temp)
            .otherwise(col("first_c"))
            .alias("temperature_c"),
            is_interpolated.alias("interpolated"),
        )
    )


def forward_fill_aqi(
    silver: DataFrame, max_age: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """For each timestamp without a plausible AQI, return the city's last valid AQI and its time, if within `max_age`."""
    latest_fresh = when(
        micros_between("latest.at", "at") <= to_micros(max_age), col("latest")
    )
    return (
        Timeline.of(silver, plausible_or_null("us_aqi"))
        .gaps()
        .select(*CITY, "at", latest_fresh.at, latest_fresh.value)
        .toDF(*CITY, "ingested_at", "source_at", "filled_us_aqi")
    )


def _find_position_change_candidates(silver: DataFrame) -> DataFrame:
    """Return all positions for city-days during which the coordinates changed, and only the first for other days.

    Coordinates rarely change, so at the cost of two scans this leaves very little data to shuffle and sort.
    """
    city_day_key = [*CITY, "day"]
    observation_columns = ["ingested_at", *POSITION]
    positions = silver.filter(all_finite(*POSITION)).select(
        *CITY, utc_date("ingested_at").alias("day"), *observation_columns
    )
    position_changed = any_of(F.min(name) != F.max(name) for name in POSITION)
    city_days = stage(
        positions.groupBy(city_day_key).agg(
            *(F.min(name).alias(name) for name in observation_columns),
            position_changed.alias("moved"),
        )
    )
    change_day_positions = positions.join(
        stage(city_days.filter("moved").select(city_day_key)), city_day_key, "left_semi"
    )
    return stage(
        city_days.filter("NOT moved").drop("moved").unionByName(change_day_positions)
    )


def build_position_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table of each city's polled coordinates, with `valid_from` and `valid_to` timestamps."""
    return (
        Timeline.of(_find_position_change_candidates(silver), struct(*POSITION))
        .versions()
        .select(
            *CITY,
            col("number").cast("int").alias("version_number"),
            "value.*",
            col("at").alias("valid_from"),
            col("until").alias("valid_to"),
        )
    )
