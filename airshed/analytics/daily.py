"""Reports built on city-day aggregates.

Readings are aggregated to daily grain first, so the size of a city's window partition depends on the
number of days rather than the polling frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    row_number,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from airshed.functions.exact import rounded_max, rounded_mean, rounded_min
from airshed.functions.signals import (
    COLD_THRESHOLD_C,
    HOT_THRESHOLD_C,
    WIND_THRESHOLD_KMH,
    aqi_category_index,
    is_extreme_weather,
)
from airshed.functions.times import HOUR, period_number, week_start
from airshed.functions.values import (
    all_finite,
    non_negative_or_null,
    plausible_or_null,
    all_plausible,
    all_not_null,
)
from airshed.operators.keys import first_per_key
from airshed.operators.refine import flatten, newest_first
from airshed.schemas import CITY, CITY_DAY

_AQI_CATEGORY_COLUMNS = (
    "good_days",
    "moderate_days",
    "sensitive_days",
    "unhealthy_days",
    "very_unhealthy_days",
)


def _filter_valid_temperatures(silver: DataFrame) -> DataFrame:
    return silver.filter(all_not_null(*CITY_DAY) & all_plausible("temperature_c"))


def _epoch_day() -> Column:
    return unix_date("ingestion_date")


def rank_top_cities(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top cities per date: `hottest` by maximum temperature and `most_polluted` by mean AQI."""
    partition_keys = ["ingestion_date", "ranking"]
    scores = (
        silver.filter(all_not_null(*CITY_DAY))
        .withColumns(
            {name: plausible_or_null(name) for name in ("temperature_c", "us_aqi")}
        )
        .groupBy(*CITY_DAY)
        .agg(
            rounded_max("temperature_c", 1).alias("hottest"),
            rounded_mean("us_aqi", 0).alias("most_polluted"),
        )
        .unpivot(list(CITY_DAY), ["hottest", "most_polluted"], "ranking", "score")
        .filter(all_not_null("score"))
    )
    rank = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(desc("score"), *CITY)
    )
    return scores.select(*partition_keys, rank.alias("place"), *CITY, "score").filter(
        col("place") <= top_n
    )


def compute_weekly_rollup(silver: DataFrame) -> DataFrame:
    """Roll up readings by week at `city`, `country` and `world` grain. Means are weighted by reading count."""
    aqi = plausible_or_null("us_aqi")
    city_weeks = (
        _filter_valid_temperatures(silver)
        .groupBy(week_start("ingestion_date").alias("week_start"), "country", "city")
        .agg(
            count("*").alias("readings"),
            F.sum("temperature_c").alias("temperature_sum"),
            F.min("temperature_c").alias("lowest"),
            F.max("temperature_c").alias("highest"),
            F.sum(aqi).alias("aqi_sum"),
            count(aqi).alias("aqi_readings"),
        )
    )
    grouping_sets = [
        ["week_start", "country", "city"],
        ["week_start", "country"],
        ["week_start"],
    ]
    grain = (
        when(col("country").isNull(), "world")
        .when(col("city").isNull(), "country")
        .otherwise("city")
    )
    measures = {
        "reading_count": F.sum("readings"),
        "city_count": count("*"),
        "avg_temp_c": F.sum("temperature_sum") / F.sum("readings"),
        "min_temp_c": F.min("lowest"),
        "max_temp_c": F.max("highest"),
        "avg_us_aqi": try_divide(F.sum("aqi_sum"), F.sum("aqi_readings")),
    }
    return (
        city_weeks.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select("week_start", grain.alias("grain"), "country", "city", *measures)
    )


def count_days_per_aqi_category(silver: DataFrame) -> DataFrame:
    """Count, per city and month, the days in each AQI category and those in a worse category than the previous day."""
    previous_day_window = (
        Window.partitionBy(*CITY).orderBy(_epoch_day()).rangeBetween(-1, -1)
    )
    category = col("band")
    return (
        silver.filter(all_not_null(*CITY_DAY))
        .withColumn("us_aqi", plausible_or_null("us_aqi"))
        .groupBy(*CITY_DAY)
        .agg(rounded_mean("us_aqi", 0).alias("aqi"))
        .withColumn("band", aqi_category_index(col("aqi")))
        .withColumn("worsened", category > F.max(category).over(previous_day_window))
        .groupBy(*CITY, trunc("ingestion_date", "month").alias("month_start"))
        .agg(
            *(
                count_if(category == index).alias(name)
                for index, name in enumerate(_AQI_CATEGORY_COLUMNS)
            ),
            count_if(category.isNull()).alias("unknown_days"),
            count_if("worsened").alias("worsened_days"),
        )
    )


def find_extreme_weather_streaks(silver: DataFrame) -> DataFrame:
    """Find each city's streaks of consecutive hot, cold or windy days. A day without readings ends a streak."""
    max_temp = col("highest")
    min_temp = col("lowest")
    mean_wind = col("wind")
    # Gaps and islands: epoch day minus row number is constant across consecutive days.
    streak_id = _epoch_day() - row_number().over(
        Window.partitionBy(*CITY).orderBy("ingestion_date")
    )
    return (
        _filter_valid_temperatures(silver)
        .groupBy(*CITY_DAY)
        .agg(
            rounded_max("temperature_c", 1).alias("highest"),
            rounded_min("temperature_c", 1).alias("lowest"),
            rounded_mean("wind_speed_kmh", 1).alias("wind"),
        )
        .filter(is_extreme_weather(max_temp, min_temp, mean_wind))
        .withColumn("spell", streak_id)
        .groupBy(*CITY, "spell")
        .agg(
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
            count("*").alias("day_count"),
            count_if(max_temp >= HOT_THRESHOLD_C).alias("hot_days"),
            count_if(min_temp <= COLD_THRESHOLD_C).alias("cold_days"),
            count_if(mean_wind >= WIND_THRESHOLD_KMH).alias("windy_days"),
            F.max(max_temp).alias("max_temp_c"),
            F.min(min_temp).alias("min_temp_c"),
        )
        .drop("spell")
    )


def compute_temperature_z_scores(
    silver: DataFrame, baseline_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compute the z-score of each daily mean temperature against a rolling baseline of the city's preceding days."""
    baseline_window = (
        Window.partitionBy(*CITY).orderBy(_epoch_day()).rangeBetween(-baseline_days, -1)
    )
    daily_mean = col("mean_temp_c")
    baseline_std = col("baseline_std_c")
    day_count = count(daily_mean).over(baseline_window)
    return (
        _filter_valid_temperatures(silver)
        .groupBy(*CITY_DAY)
        .agg(avg("temperature_c").alias("mean_temp_c"))
        .withColumns(
            {
                "baseline_days": day_count.cast("int"),
                "baseline_mean_c": when(
                    day_count >= min_days, avg(daily_mean).over(baseline_window)
                ),
                "baseline_std_c": when(
                    day_count >= min_days, stddev_samp(daily_mean).over(baseline_window)
                ),
            }
        )
        .withColumn(
            "z_score",
            when(
                baseline_std >= 0.001,
                (daily_mean - col("baseline_mean_c")) / baseline_std,
            ),
        )
    )


def compute_hour_weighted_metrics(silver: DataFrame) -> DataFrame:
    """Compute each city-day's mean temperature and total rainfall, weighted by reading (as in Gold) and by clock hour.

    In Gold, an hour polled ten times has ten times the weight in the mean, and its rainfall is summed ten times.
    """
    precipitation = non_negative_or_null("precipitation_mm")
    return (
        _filter_valid_temperatures(silver.filter(all_not_null("ingested_at")))
        .groupBy(*CITY_DAY, period_number("ingested_at", HOUR))
        .agg(
            count("*").alias("readings"),
            avg("temperature_c").alias("temperature"),
            F.sum(precipitation).alias("rain_sum"),
            avg(precipitation).alias("rain"),
        )
        .groupBy(*CITY_DAY)
        .agg(
            F.sum("readings").alias("reading_count"),
            count("*").alias("hour_count"),
            (F.sum(col("temperature") * col("readings")) / F.sum("readings")).alias(
                "temp_by_reading_c"
            ),
            avg("temperature").alias("temp_by_hour_c"),
            F.sum("rain_sum").alias("rain_by_reading_mm"),
            F.sum("rain").alias("rain_by_hour_mm"),
        )
    )


def summarize_weather_codes(feed: DataFrame) -> DataFrame:
    """Return the most frequent and most severe weather code per city-day, using the latest version of each reading.

    Reads the typed Bronze feed because Silver drops the code. Ties are broken in favour of the more severe code.
    """
    feed_with_code = feed.withColumn(
        "code", col("weather_raw.current.weather_code")
    ).filter(all_finite("code"))
    messages = flatten(feed_with_code, keep=["code", "sent_at", "message_id"]).filter(
        all_not_null(*CITY, "ingested_at")
    )
    return (
        first_per_key(messages, [*CITY, "ingested_at"], newest_first())
        .groupBy(*CITY_DAY, "code")
        .count()
        .groupBy(*CITY_DAY)
        .agg(
            F.sum("count").alias("reading_count"),
            F.max(struct("count", "code"))["code"].alias("prevailing_code"),
            F.max("count").alias("prevailing_count"),
            F.max("code").alias("worst_code"),
        )
    )
