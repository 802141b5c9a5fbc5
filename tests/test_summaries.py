"""Tests for daily summaries, exact rounding, AQI categories and the extreme weather flag."""

import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from airshed.functions.signals import AQI_CATEGORIES, aqi_category
from airshed.operators.summaries import classify_readings, summarise_days
from airshed.schemas import GOLD
from tests.samples import NAN, evaluate_expression, make_df, collect_sorted, readings


def round_half_up(value, decimals):
    return Decimal(str(value)).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP)


def test_daily_summary_matches_gold_schema(spark):
    assert summarise_days(readings(spark, {})).dtypes == make_df(spark, GOLD, []).dtypes


def test_aqi_category_upper_bounds_are_inclusive(spark):
    values = [-5, 50, 50.01, 100, 101, 150, 151, 200, 201, None, NAN]
    expected = [AQI_CATEGORIES[band] for band in (0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 4)]
    assert (
        evaluate_expression(spark, aqi_category(col("x")), "double", values) == expected
    )


def test_missing_aqi_label_is_configurable(spark):
    daily_df = summarise_days(readings(spark, {"us_aqi": None}), missing_aqi="Unknown")
    assert collect_sorted(daily_df, "aqi_category") == ["Unknown"]


def test_classification_uses_rounded_values_for_days_and_raw_values_for_readings(spark):
    readings_df = readings(
        spark,
        {"city": "a", "temperature_c": 39.95, "us_aqi": 50.4},
        {"city": "b", "temperature_c": -19.95},
        {"city": "c", "wind_speed_kmh": 59.95},
    )
    signal_columns = ("aqi_category", "extreme_weather_flag")
    assert (
        collect_sorted(summarise_days(readings_df), *signal_columns)
        == [("Good", True)] * 3
    )
    assert collect_sorted(classify_readings(readings_df), *signal_columns) == [
        ("Good", False),
        ("Good", False),
        ("Moderate", False),
    ]


def test_missing_wind_at_mild_temperature_gives_null_daily_flag_and_false_reading_flag(
    spark,
):
    readings_df = readings(
        spark,
        {"city": "a", "wind_speed_kmh": None},
        {"city": "b", "wind_speed_kmh": NAN},
        {"city": "c", "wind_speed_kmh": None, "temperature_c": 40.0},
    )
    assert collect_sorted(summarise_days(readings_df), "extreme_weather_flag") == [
        None,
        None,
        True,
    ]
    assert collect_sorted(classify_readings(readings_df), "extreme_weather_flag") == [
        False,
        False,
        True,
    ]


def test_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(2)
    values_by_city = defaultdict(list)
    edge_cases = [
        None,
        NAN,
        math.inf,
        1e12,
        -1e12,
        999_999_999_999.25,
        -123_456_789_012.5,
        0.0499995,
        -0.0499994,
        1e-9,
    ]
    for _ in range(2000):
        value = (
            rng.choice(edge_cases)
            if rng.random() < 0.1
            else round(rng.uniform(-3, 3), rng.choice([1, 2, 9]))
        )
        values_by_city[str(rng.randrange(700))].append(value)
    rows = [
        {"city": city, "temperature_c": value, "precipitation_mm": value}
        for city, values in values_by_city.items()
        for value in values
    ]

    def compute_expected_measures(values):
        valid_values = [
            round_half_up(value, 6)
            for value in values
            if value is not None and abs(value) < 1e12
        ]
        aggregates = (
            (
                sum(valid_values) / len(valid_values),
                max(valid_values),
                min(valid_values),
                sum(valid_values),
            )
            if valid_values
            else [None] * 4
        )
        return (
            *(
                None if value is None else float(round_half_up(value, 1))
                for value in aggregates
            ),
            len(values),
        )

    measure_columns = (
        "avg_temp_c",
        "max_temp_c",
        "min_temp_c",
        "total_precipitation_mm",
        "reading_count",
    )
    daily_df = summarise_days(readings(spark, *rows).repartition(7))
    assert collect_sorted(daily_df, "city", *measure_columns) == [
        (city, *compute_expected_measures(values_by_city[city]))
        for city in sorted(values_by_city)
    ]
