"""Shopper segmentation based on browsing and purchase activity."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import funnel_counts
from shoptrail.operators.cleaning import drop_nulls
from shoptrail.plans.scratch import materialize

_FEATURE_COLUMNS = ("sessions", "views", "carts", "purchases")
_POINTS_PER_TASK = 100_000


def segment_shoppers(events: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's activity counts and k-means ``segment``, where 0 is the least active.

    Users are clustered on their standardised log counts. Users with identical counts are
    aggregated into one weighted point, which greatly reduces the size of the training set.
    """
    user_counts = materialize(
        drop_nulls(events, "user_id")
        .groupBy("user_id")
        .agg(F.count_distinct("user_session").alias("sessions"), *funnel_counts())
    )
    features = F.array(
        *_standardise_features(
            user_counts, [F.log1p(name) for name in _FEATURE_COLUMNS]
        )
    )
    weighted_points = materialize(
        user_counts.groupBy(*_FEATURE_COLUMNS)
        .count()
        .withColumn("features", array_to_vector(features))
    )
    centroids = sorted(_fit_centroids(weighted_points, segments, seed), key=sum)
    return user_counts.withColumn(
        "segment", _nearest_centroid_index(centroids, features)
    )


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = [F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    return [
        (x - mean) / stddev if has_variance else F.lit(0.0)
        for x, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).first(), strict=True
        )
    ]


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    num_points = points.count()
    if num_points <= k:
        return [row.features.toArray().tolist() for row in points.collect()]
    # K-means initialisation samples each partition, so fix partitioning and order for reproducibility.
    partitioned = points.repartition(
        1 + num_points // _POINTS_PER_TASK, *_FEATURE_COLUMNS
    )
    kmeans = KMeans(k=k, seed=seed, weightCol="count", tol=0.01)
    model = kmeans.fit(partitioned.sortWithinPartitions(*_FEATURE_COLUMNS))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid_index(
    centroids: Sequence[Sequence[float]], features: Column
) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(centroid, features, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    distances = F.transform(
        F.lit(centroids).cast("array<array<double>>"), squared_distance
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
