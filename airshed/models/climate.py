"""Cluster cities by climate."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from airshed.functions.values import any_of, all_finite, all_plausible, all_not_null
from airshed.schemas import CITY
from airshed.sources.storage import stage

_MEANS = {
    "avg_temp_c": "temperature_c",
    "avg_humidity_pct": "humidity_pct",
    "avg_wind_speed_kmh": "wind_speed_kmh",
}


def cluster_climates(
    silver: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return each city's mean temperature, humidity and wind speed, and its k-means cluster on standardized means."""
    cities_df = stage(
        silver.filter(
            all_not_null(*CITY)
            & all_plausible("temperature_c", "humidity_pct")
            & all_finite("wind_speed_kmh")
        )
        .groupBy(*CITY)
        .agg(*(avg(measurement).alias(name) for name, measurement in _MEANS.items()))
    )
    # Spark's k-means fails on fewer than two distinct points.
    if not cities_df.agg(any_of(F.min(name) < F.max(name) for name in _MEANS)).first()[
        0
    ]:
        return cities_df.withColumn("cluster_id", lit(0))
    stages = [
        VectorAssembler(inputCols=list(_MEANS), outputCol="means"),
        StandardScaler(inputCol="means", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster_id"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(cities_df)
        .transform(cities_df)
        .select(*cities_df.columns, "cluster_id")
    )
