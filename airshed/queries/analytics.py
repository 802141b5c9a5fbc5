"""Analytics queries over the readings: daily aggregates, time series, spatial analysis and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import (
    clipping,
    correlation,
    daily,
    estimates,
    neighbours,
    pollution,
    series,
)
from airshed.sources.dataset import read_table
from airshed.sources.storage import create_work_folder


def daily_city_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten hottest and ten most polluted cities."""
    return daily.rank_top_cities(read_table(spark, data_dir, "silver_history"))


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly temperature and air quality at city, country and global level."""
    return daily.compute_weekly_rollup(read_table(spark, data_dir, "silver_history"))


def aqi_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each AQI category per city and month, and how often the category worsened."""
    return daily.count_days_per_aqi_category(
        read_table(spark, data_dir, "silver_history")
    )


def extreme_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's streaks of extreme weather days: heat waves, cold snaps and storms."""
    return daily.find_extreme_weather_streaks(
        read_table(spark, data_dir, "silver_history")
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature z-scores per city to detect anomalies that fixed thresholds miss."""
    return daily.compute_temperature_z_scores(
        read_table(spark, data_dir, "silver_history")
    )


def polling_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much uneven polling biases each city's daily mean temperature and inflates its rainfall."""
    return daily.compute_hour_weighted_metrics(
        read_table(spark, data_dir, "silver_history")
    )


def daily_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's prevailing and worst weather condition per day from the bronze feed."""
    return daily.summarize_weather_codes(read_table(spark, data_dir, "bronze_feed"))


def weather_air_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's PM2.5 with temperature, humidity, wind and rain."""
    return correlation.correlate_with_particles(
        read_table(spark, data_dir, "silver_history")
    )


def rolling_particulates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's trailing 24-hour particulate means, the standard measure of exposure."""
    return series.compute_rolling_particulate_means(
        read_table(spark, data_dir, "silver_history")
    )


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to hourly intervals, filling short gaps."""
    return series.resample_hourly(read_table(spark, data_dir, "silver_history"))


def aqi_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing AQI values from recent readings so gaps are not misclassified as very unhealthy air."""
    return series.forward_fill_aqi(read_table(spark, data_dir, "silver_history"))


def city_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned history of the coordinates each city was polled at."""
    return series.build_position_history(read_table(spark, data_dir, "silver_history"))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's plausible temperature range by sigma clipping until no outliers remain."""
    return clipping.sigma_clip_temperatures(
        read_table(spark, data_dir, "silver_history")
    )


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each registry entry's five nearest neighbours within 100 km, for fallbacks and duplicate detection."""
    return neighbours.find_nearest_neighbours(read_table(spark, data_dir, "cities"))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose daily temperature deviates from their neighbours', suggesting wrong coordinates or bias."""
    return neighbours.compare_with_neighbours(
        read_table(spark, data_dir, "silver_history")
    )


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily mean temperatures onto a half-degree grid for maps."""
    return neighbours.interpolate_grid(read_table(spark, data_dir, "silver_history"))


def neighbour_aqi_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily AQI by propagating values outward from cities that have one."""
    return neighbours.spread_aqi(read_table(spark, data_dir, "silver_history"))


def pollution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each city-day with unhealthy air to a regional pollution event."""
    return pollution.group_into_events(read_table(spark, data_dir, "silver_history"))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each measurement per country, to inform tighter range rules."""
    return estimates.estimate_quantiles_by_country(
        read_table(spark, data_dir, "silver_history")
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct city and reading counts per period."""
    sketches = estimates.sketch_table(spark, f"{create_work_folder(spark)}/sketches")
    sketches.replace_partitions(
        estimates.build_daily_sketches(read_table(spark, data_dir, "silver_history"))
    )
    return estimates.estimate_distinct_counts(sketches.read())


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cities that account for at least 2% of the history and so dominate storage and averages."""
    return estimates.find_heavy_hitter_cities(
        read_table(spark, data_dir, "silver_history")
    )


def sampled_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate violation rates for the default rules from a 10% sample of the history."""
    return estimates.estimate_violation_rates(
        read_table(spark, data_dir, "silver_history")
    )
