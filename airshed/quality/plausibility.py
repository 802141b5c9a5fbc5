"""Plausibility checks that detect bad values the range rules cannot catch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from airshed.functions.signals import (
    AQI_BREAKPOINTS,
    aqi_category_index,
    particulate_aqi,
)
from airshed.functions.times import to_micros, micros_between
from airshed.functions.values import (
    FRESHNESS_LIMIT,
    all_of,
    all_finite,
    non_negative_or_null,
    nan_as_null,
    all_plausible,
    all_not_null,
)
from airshed.operators.ranking import running_totals
from airshed.operators.timeline import Timeline
from airshed.schemas import CITY, MEASUREMENTS
from airshed.sources.storage import stage

_WEATHER_STATE = ("temperature_c", "humidity_pct", "wind_speed_kmh")


def find_flatline_spans(
    silver_df: DataFrame,
    longer_than: timedelta = FRESHNESS_LIMIT,
    min_readings: int = 3,
) -> DataFrame:
    """Find time spans in which a city's temperature, humidity and wind speed all stayed constant."""
    state = struct(*(nan_as_null(name).alias(name) for name in _WEATHER_STATE))
    is_flatline = (col("length") >= min_readings) & (
        micros_between("first_at", "last_at") > to_micros(longer_than)
    )
    return (
        Timeline.of(silver_df.filter(all_finite("temperature_c")), state)
        .runs(keep=is_flatline)
        .select(
            *CITY,
            "first_at",
            "last_at",
            col("length").alias("reading_count"),
            "value.*",
        )
    )


def find_temperature_spikes(
    silver_df: DataFrame, min_jump_c: float = 10.0, max_gap: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Find temperatures at least `min_jump_c` above both adjacent readings, or that far below both."""
    deltas = [
        F.round(col("value") - col(f"{side}.value"), 6) for side in ("previous", "next")
    ]
    is_spike = (least(*deltas) >= min_jump_c) | (greatest(*deltas) <= -min_jump_c)
    longest_gap = greatest(
        micros_between("previous.at", "at"), micros_between("at", "next.at")
    )
    has_neighbours = all_not_null("previous", "next") & (
        longest_gap <= to_micros(max_gap)
    )
    # Rounding is expensive, so this pre-filter eliminates nearly all readings first.
    is_candidate = F.abs(col("value") - col("previous.value")) > min_jump_c - 0.001
    return (
        Timeline.of(
            silver_df.filter(all_plausible("temperature_c")), col("temperature_c")
        )
        .with_neighbours(keep=is_candidate & has_neighbours & is_spike)
        .select(
            *CITY,
            col("at").alias("ingested_at"),
            col("value").alias("temperature_c"),
            col("previous.value").alias("previous_c"),
            col("next.value").alias("next_c"),
        )
    )


def drift_per_day(silver_df: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each day's measurements and the preceding days'.

    Readings are pre-aggregated to counts per day and value, so only those counts are replicated to the
    days whose baseline includes them.
    """
    group_cols = ["ingestion_date", "column_name"]
    value_counts_df = stage(
        silver_df.filter(all_not_null("ingestion_date"))
        .unpivot("ingestion_date", list(MEASUREMENTS), "column_name", "value")
        .filter(all_finite("value"))
        .groupBy(*group_cols, "value")
        .count()
    )
    days_later = col("days_later")
    count = col("count")
    histogram_df = (
        value_counts_df.withColumn(
            "days_later", explode(sequence(lit(0), lit(baseline_days)))
        )
        .withColumn("ingestion_date", date_add("ingestion_date", days_later))
        .groupBy(*group_cols, "value")
        .agg(
            F.sum(when(days_later == 0, count).otherwise(0)).alias("own"),
            F.sum(when(days_later > 0, count).otherwise(0)).alias("baseline"),
        )
    )
    cdf_diff = try_divide("own_up_to", "own_total") - try_divide(
        "baseline_up_to", "baseline_total"
    )
    return (
        running_totals(histogram_df, group_cols, "value", ["own", "baseline"])
        .groupBy(*group_cols)
        .agg(
            F.max("own_total").alias("value_count"),
            F.max("baseline_total").alias("baseline_count"),
            F.max(F.abs(cdf_diff)).alias("distance"),
        )
        .filter(col("distance").isNotNull())
    )


def compare_aqi_to_particulates(silver_df: DataFrame) -> DataFrame:
    """Compare the reported AQI with the AQI implied by the same reading's particulates, per city.

    Other pollutants can only raise the index, so a reading counts as `understated` if its reported category
    is better than the implied one. This is only indicative, because the index is defined on 24-hour means.
    """
    reported = col("us_aqi")
    implied = col("implied")
    is_comparable = (
        all_not_null(*CITY)
        & all_plausible("us_aqi")
        & all_of(non_negative_or_null(name).isNotNull() for name in AQI_BREAKPOINTS)
    )
    return (
        silver_df.filter(is_comparable)
        .withColumn("implied", greatest(*map(particulate_aqi, AQI_BREAKPOINTS)))
        .groupBy(*CITY)
        .agg(
            F.count("*").alias("reading_count"),
            avg(reported - implied).alias("mean_difference"),
            F.max(F.abs(reported - implied)).alias("largest_difference"),
            count_if(aqi_category_index(reported) < aqi_category_index(implied)).alias(
                "understated_count"
            ),
        )
    )
