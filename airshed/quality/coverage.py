"""Coverage audits that find missing data by city, country and hour. The quality gate only checks at table level."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    lpad,
    pmod,
    sort_array,
    split,
    struct,
    unix_date,
    when,
)

from airshed.functions.times import (
    HOUR,
    as_utc,
    to_micros,
    micros_between,
    period_number,
    utc_date,
)
from airshed.functions.values import FRESHNESS_LIMIT, nan_as_null, all_not_null
from airshed.schemas import CITY, MEASUREMENTS
from airshed.sources.storage import stage


def _registered_cities(registry: DataFrame) -> DataFrame:
    return (
        registry.select(col("name").alias("city"), "country")
        .filter(all_not_null(*CITY))
        .distinct()
    )


def _expand_date_range(df: DataFrame, dates_df: DataFrame, date_col: str) -> DataFrame:
    # The array size depends on the number of distinct dates, not the row count.
    dates = dates_df.agg(collect_set(date_col)).scalar()
    return df.withColumn(date_col, dates).withColumn(date_col, explode(date_col))


def completeness_per_city(silver: DataFrame) -> DataFrame:
    """Count null or NaN values per city and column, and report when a value was last present."""

    def build_column_stats(name: str) -> Column:
        is_present = (
            nan_as_null(name) if name in MEASUREMENTS else col(name)
        ).isNotNull()
        return struct(
            lit(name).alias("column_name"),
            count_if(~is_present).alias("missing_count"),
            F.max(when(is_present, col("ingested_at"))).alias("last_present_at"),
        )

    column_stats = array(
        *(build_column_stats(name) for name in ("ingested_at", *MEASUREMENTS))
    )
    return (
        silver.groupBy(*CITY)
        .agg(F.count("*").alias("row_count"), column_stats.alias("tallies"))
        .select(*CITY, "row_count", inline("tallies"))
        .withColumn("missing_share", col("missing_count") / col("row_count"))
        .select(
            *CITY,
            "column_name",
            "row_count",
            "missing_count",
            "missing_share",
            "last_present_at",
        )
    )


def freshness_per_city(
    silver: DataFrame,
    registry: DataFrame,
    now: datetime,
    max_age: timedelta = FRESHNESS_LIMIT,
) -> DataFrame:
    """Classify each city in the registry or Silver as `fresh`, `stale` or `never` seen."""
    city_stats = (
        silver.filter(all_not_null(*CITY))
        .groupBy(*CITY)
        .agg(
            F.count("*").alias("reading_count"), F.max("ingested_at").alias("newest_at")
        )
    )
    age = micros_between("newest_at", lit(as_utc(now)))
    status = (
        when(age.isNull(), "never")
        .when(age <= to_micros(max_age), "fresh")
        .otherwise("stale")
    )
    return (
        _registered_cities(registry)
        .withColumn("registered", lit(True))
        .join(city_stats, list(CITY), "full")
        .fillna({"registered": False, "reading_count": 0})
        .withColumns({"age_micros": age, "status": status})
    )


def volume_per_country(silver: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Compare each country's daily row count with its median over the previous seven days, including empty days."""
    counts = stage(
        silver.filter(all_not_null("country", "ingestion_date"))
        .groupBy("country", "ingestion_date")
        .agg(F.count("*").alias("row_count"))
    )
    date_spine = _expand_date_range(
        counts.select("country").distinct(), counts, "ingestion_date"
    )

    trailing_window = (
        Window.partitionBy("country")
        .orderBy(unix_date("ingestion_date"))
        .rangeBetween(-7, -1)
    )
    rolling_median = get(
        sort_array(collect_list("row_count").over(trailing_window), asc=False), 3
    )
    count = col("row_count")
    baseline = col("usual_count")
    status = (
        when(baseline == 0, "no_baseline")
        .when(count < (1 - tolerance) * baseline, "low")
        .when(count > (1 + tolerance) * baseline, "high")
        .otherwise("ok")
    )
    return (
        date_spine.join(counts, ["country", "ingestion_date"], "left")
        .fillna({"row_count": 0})
        .withColumn("usual_count", coalesce(rolling_median, lit(0)))
        .withColumn("status", status)
    )


def hours_polled(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the number of clock hours with a reading and the longest gap, per registered city and UTC day."""
    polls = silver.filter(all_not_null("ingested_at")).select(
        *CITY,
        utc_date("ingested_at").alias("poll_date"),
        pmod(period_number("ingested_at", HOUR), lit(24)).cast("int").alias("hour"),
    )
    bitmasks = stage(
        polls.groupBy(*CITY, "poll_date").agg(
            expr("bit_or(shiftleft(1, hour))").alias("hour_bits")
        )
    )
    gaps = split(lpad(F.bin("hour_bits"), 24, "0"), "1")
    return (
        _expand_date_range(_registered_cities(registry), bitmasks, "poll_date")
        .join(bitmasks, [*CITY, "poll_date"], "left")
        .fillna({"hour_bits": 0})
        .select(
            *CITY,
            "poll_date",
            bit_count("hour_bits").alias("hours_covered"),
            length(array_max(gaps)).alias("longest_gap_hours"),
        )
    )
