"""K-means clustering of IPs by behaviour."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    bit_count,
    bit_or,
    collect_set,
    count,
    lit,
    log,
    pmod,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from clicksieve.functions.columns import bit_mask, sum_columns, sum_or_zero
from clicksieve.functions.times import floor_div
from clicksieve.settings import MINUTE_S
from clicksieve.storage.folders import materialize, storing_only_its_result

Point = Sequence[float]


@storing_only_its_result
def cluster_ips(events: DataFrame, kinds: int = 6, seed: int = 1) -> DataFrame:
    """Return each IP with four behaviour metrics and its k-means ``cluster_no``.

    ``kinds`` is the number of clusters. None is empty as long as there are enough distinct points.
    """
    profiles = materialize(_build_profiles(events), "ip-profiles")
    scaled = profiles.withColumn("point", _standardise(profiles))
    points = materialize(
        scaled.groupBy("point").agg(count("*").alias("weight")), "points"
    )
    centroids = []
    if points.count() > kinds:
        k_means = KMeans(k=kinds, weightCol="weight", maxIter=100, tol=5e-3, seed=seed)
        model = k_means.fit(
            points.withColumn("features", array_to_vector(F.col("point")))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids = _reseed_empty_clusters(points, centroids, kinds)
    return scaled.withColumn("cluster_no", _nearest_centroid(centroids)["number"]).drop(
        "point"
    )


def _build_profiles(events: DataFrame) -> DataFrame:
    """Compute the event count, click rate, category count and active minutes per IP.

    Categories and minutes are aggregated separately because their combined cardinality is much
    higher. Active minutes are counted exactly, using 64-bit bitmaps with one bit per minute.
    """
    minute = floor_div(F.col("unix_time"), MINUTE_S)
    categories = events.groupBy("ip", "category_id").agg(
        *sum_columns("clicks", "views")
    )
    minutes = events.groupBy("ip", floor_div(minute, 64).alias("word_no")).agg(
        bit_count(bit_or(bit_mask(pmod(minute, lit(64))))).alias("minutes")
    )
    n_events = F.sum(F.col("clicks") + F.col("views"))
    return (
        categories.unionByName(minutes, allowMissingColumns=True)
        .groupBy("ip")
        .agg(
            n_events.alias("events"),
            (F.sum("clicks") / n_events).alias("click_rate"),
            count("category_id").alias("n_categories"),
            sum_or_zero("minutes").alias("active_minutes"),
        )
    )


def _standardise(profiles: DataFrame) -> Column:
    """Return an array of features scaled to zero mean and unit variance, or 0 if constant."""
    features = [
        F.col("click_rate"),
        *map(log, ("events", "n_categories", "active_minutes")),
    ]
    stats = profiles.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    return array(
        *(
            (col - mean) / stddev if has_variance else lit(0.0)
            for col, (mean, stddev, has_variance) in zip(features, stats)
        )
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the squared ``distance`` and index (``number``) of the centroid nearest ``point``."""

    def indexed_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda x, y: (x - y) ** 2)
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), index.cast("long").alias("number"))

    centroid_array = lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    return array_min(transform(centroid_array, indexed_distance))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Drop the centroids of empty clusters and refill up to ``k`` by farthest-point seeding."""
    while True:
        summary = (
            points.select("point", _nearest_centroid(centroids).alias("nearest"))
            .agg(
                collect_set("nearest.number").alias("used"),
                F.max(struct("nearest.distance", "point")).alias("worst"),
            )
            .first()
        )
        centroids = [centroids[index] for index in sorted(summary.used)]
        if len(centroids) == k or summary.worst is None or summary.worst.distance == 0:
            return centroids
        centroids.append(summary.worst.point)
