"""Per-city correlation between PM2.5 and weather factors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    lit,
    nanvl,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from airshed.functions.values import (
    all_finite,
    finite_or_null,
    all_plausible,
    all_not_null,
)
from airshed.schemas import CITY

FACTORS = ("temperature_c", "humidity_pct", "wind_speed_kmh", "precipitation_mm")


def _correlation_with(name: str) -> Column:
    factor = finite_or_null(name)
    pm2_5 = when(all_finite(name), col("pm2_5"))
    # Spark's built-in corr raises on a constant column in ANSI mode.
    pearson = try_divide(
        covar_pop(factor, pm2_5), stddev_pop(factor) * stddev_pop(pm2_5)
    )
    both_vary = (F.min(factor) < F.max(factor)) & (F.min(pm2_5) < F.max(pm2_5))
    return struct(
        lit(name).alias("factor"),
        count(factor).alias("pair_count"),
        when(both_vary, nanvl(pearson, lit(None))).alias("correlation"),
    )


def correlate_with_particles(silver: DataFrame) -> DataFrame:
    """Return the Pearson correlation with PM2.5 per city and weather factor, or null if either is constant."""
    return (
        silver.filter(
            all_not_null(*CITY) & all_plausible("temperature_c") & all_finite("pm2_5")
        )
        .groupBy(*CITY)
        .agg(array(*map(_correlation_with, FACTORS)).alias("factors"))
        .select(*CITY, inline("factors"))
        .filter(col("pair_count") > 0)
    )
