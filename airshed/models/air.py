"""Air quality models: AQI imputation from particulates and day-ahead warnings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    unix_date,
    when,
)

from airshed.functions.exact import rounded_mean
from airshed.functions.signals import MODERATE_AQI_LIMIT
from airshed.functions.times import HOUR, period_number
from airshed.functions.values import (
    PLAUSIBLE_RANGES,
    non_negative_or_null,
    plausible_or_null,
    all_plausible,
    all_not_null,
)
from airshed.models.linear import fit_logistic_regression, fit_linear_regression
from airshed.schemas import CITY, CITY_DAY
from airshed.sources.storage import stage

# Spline knots, as concentrations in micrograms per cubic metre.
_KNOTS = tuple(round(4 * 2 ** (step / 2)) for step in range(15))

# Ratios of PM10 to PM2.5 above which coarse dust may start to drive the AQI.
_DUST_RATIOS = (2, 3, 4, 6)

# Each log-scale bin is about 3% wide. Readings in the same bin form one weighted training row.
_BINS_PER_LOG_UNIT = 32


def _particulate_features() -> dict[str, Column]:
    capped_pm10 = f"least(pm10, {2 * _KNOTS[-1]})"
    return {
        **{f"fine_up_to_{knot}": expr(f"least(pm2_5, {knot})") for knot in _KNOTS},
        **{
            f"dust_over_{ratio}": expr(f"greatest({capped_pm10} - {ratio} * pm2_5, 0)")
            for ratio in _DUST_RATIOS
        },
    }


def _fit_aqi_spline(train_df: DataFrame) -> Column:
    """Fit the spline to the mean of each concentration bin, which bounds the number of training rows."""
    bin_keys = (
        floor(log(col(name) + 1) * _BINS_PER_LOG_UNIT) for name in ("pm2_5", "pm10")
    )
    means = (avg(name).alias(name) for name in ("pm2_5", "pm10", "label"))
    features = _particulate_features()
    binned_df = (
        train_df.groupBy(*bin_keys)
        .agg(*means, count("*").alias("readings"))
        .withColumns(features)
    )
    return fit_linear_regression(binned_df, list(features), "label", weight="readings")


def impute_aqi(silver: DataFrame, train_cutoff: date) -> DataFrame:
    """Predict AQI from particulates for unlabelled rows (`imputed`) and labelled rows from `train_cutoff` (`holdout`).

    AQI is piecewise linear in concentration, so the model is a linear spline.
    """
    is_valid = (
        all_not_null("ingestion_date")
        & non_negative_or_null("pm2_5").isNotNull()
        & non_negative_or_null("pm10").isNotNull()
    )
    features_df = silver.filter(is_valid).withColumns(
        {"label": plausible_or_null("us_aqi"), **_particulate_features()}
    )
    is_training = all_not_null("label") & (col("ingestion_date") < train_cutoff)
    prediction = _fit_aqi_spline(features_df.filter(is_training))
    min_aqi, max_aqi = PLAUSIBLE_RANGES["us_aqi"]
    return features_df.filter(~is_training).select(
        *CITY,
        "ingested_at",
        "pm2_5",
        "pm10",
        when(all_not_null("label"), "holdout").otherwise("imputed").alias("row_role"),
        col("label").alias("actual_us_aqi"),
        least(greatest(prediction, lit(min_aqi)), lit(max_aqi)).alias(
            "predicted_us_aqi"
        ),
    )


def _build_warning_features(silver: DataFrame) -> tuple[DataFrame, list[str]]:
    """Build the label and lagged AQI features for each city-day. Features use earlier days only."""
    log_aqi = log1p("us_aqi")
    hour_of_day = pmod(period_number("ingested_at", HOUR), lit(24))
    daily_df = (
        silver.filter(all_not_null(*CITY_DAY) & all_plausible("us_aqi"))
        .groupBy(*CITY_DAY)
        .agg(
            (rounded_mean("us_aqi", 0) > MODERATE_AQI_LIMIT).alias("unhealthy"),
            avg(log_aqi).alias("level"),
            coalesce(avg(when(hour_of_day >= 20, log_aqi)), avg(log_aqi)).alias(
                "closing_level"
            ),
        )
    )

    def trailing_mean(name: str, lookback_days: int) -> Column:
        window = (
            Window.partitionBy(*CITY)
            .orderBy(unix_date("ingestion_date"))
            .rangeBetween(-lookback_days, -1)
        )
        return avg(name).over(window)

    features = {
        "yesterday": trailing_mean("level", 1),
        "last_night": trailing_mean("closing_level", 1),
        "last_days": trailing_mean("level", 2),
        "usual": trailing_mean("level", 28),
        "usual_night": trailing_mean("closing_level", 28),
    }
    features_df = daily_df.select(
        *CITY_DAY,
        "unhealthy",
        *(feature.alias(name) for name, feature in features.items()),
    )
    return features_df.filter(all_not_null("yesterday")), list(features)


def predict_unhealthy_air(silver: DataFrame, train_cutoff: date) -> DataFrame:
    """Predict the day-ahead probability of worse-than-moderate AQI for each city-day from `train_cutoff` onwards.

    The model is a logistic regression on the previous day's AQI, the previous night's AQI and trailing averages.
    """
    features_df, feature_cols = _build_warning_features(silver)
    features_df = stage(features_df)
    is_training = col("ingestion_date") < train_cutoff
    probability = fit_logistic_regression(
        features_df.filter(is_training), feature_cols, "unhealthy"
    )
    return features_df.filter(~is_training).select(
        *CITY_DAY, "unhealthy", probability.alias("probability")
    )
