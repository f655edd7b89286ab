"""Similarity search and clustering of cities by weather."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
)

from skyledger.catalog import query
from skyledger.functions.rounding import FLOAT_TOLERANCE, hundredths
from skyledger.models.series import collect_temperature_series
from skyledger.operators.nearest_vectors import nearest_vectors
from skyledger.operators.top_rows import top_n_per_key
from skyledger.plans.staging import is_dry, is_observed, read_staging
from skyledger.sources.scratch import materialize

CLIMATE_FEATURES = ["avg_temp", "temp_stddev", "avg_rain_mm", "dry_share"]

# Maximum number of k-means runs. It restarts if a cluster is empty or the explained variance is too low.
_MAX_STARTS = 6
_MIN_EXPLAINED_VARIANCE = 0.5


def find_similar_cities(staging: DataFrame, k: int = 5, days: int = 30) -> DataFrame:
    """Find each city's ``k`` approximate nearest neighbors by its last ``days`` observed mean temperatures."""
    recent = top_n_per_key(
        staging.filter(is_observed()), ["city"], [desc("weather_date")], days
    )
    profiles = (
        collect_temperature_series(recent)
        .filter(F.size("series") == days)
        .toDF("name", "vector")
    )
    return nearest_vectors(profiles, k).withColumnsRenamed(
        {"name": "city", "other": "similar_city"}
    )


def cluster_climates(
    staging: DataFrame, n_clusters: int = 5, min_days: int = 60
) -> DataFrame:
    """Return each city's temperature and precipitation features and the k-means cluster assigned from them."""
    climates = (
        staging.filter(is_observed())
        .groupBy("city")
        .agg(
            count("*").alias("days"),
            avg("temperature_mean").alias("avg_temp"),
            stddev_samp("temperature_mean").alias("temp_stddev"),
            avg("precipitation_mm").alias("avg_rain_mm"),
            avg(is_dry().cast("double")).alias("dry_share"),
        )
    )
    climates = materialize(climates.filter(col("days") >= min_days), "climates")
    n_cities, *feature_stats = climates.agg(
        count("*"), *[struct(avg(name), stddev_pop(name)) for name in CLIMATE_FEATURES]
    ).first()
    scaled = [
        (col(name) - mean) / sd
        for name, (mean, sd) in zip(CLIMATE_FEATURES, feature_stats)
        if sd and sd > FLOAT_TOLERANCE
    ]

    if scaled:
        points = climates.withColumn("features", array_to_vector(array(*scaled)))
        clustered = _fit_best_kmeans(
            points, n_clusters, total_variance=n_cities * len(scaled)
        ).transform(points)
    else:
        clustered = climates.withColumn("cluster_id", lit(0))
    return clustered.select(
        "city",
        *[hundredths(name).alias(name) for name in CLIMATE_FEATURES],
        "cluster_id"
    )


def _fit_best_kmeans(
    points: DataFrame, n_clusters: int, total_variance: float
) -> KMeansModel:
    fits = []
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=n_clusters,
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=100,
            predictionCol="cluster_id",
        ).fit(points)
        n_empty = n_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        fits.append((n_empty, model.summary.trainingCost, attempt, model))
        if (
            not n_empty
            and model.summary.trainingCost
            <= (1 - _MIN_EXPLAINED_VARIANCE) * total_variance
        ):
            break
    return min(fits)[-1]


@query
def approx_similar_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city, return the five others with the most similar recent temperatures, regardless of location."""
    return find_similar_cities(read_staging(spark, data_dir))


@query
def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five climate clusters."""
    return cluster_climates(read_staging(spark, data_dir))
