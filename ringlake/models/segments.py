"""Behaviour segmentation: clusters subscribers by call type mix and time of day."""

from __future__ import annotations

import functools

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.concurrency import run_concurrently
from ringlake.functions.calls import CALL_TYPES, count_of_type, has_start
from ringlake.sources.datasets import read_tables
from ringlake.workspace import materialize

NIGHT_ENDS_AT_HOUR = 6
SHARES = (*(f"{call_type}_share" for call_type in CALL_TYPES), "night_share")

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4


def behaviour_shares(calls: DataFrame, subscriber_log: DataFrame) -> DataFrame:
    """Compute call type and night call shares per known subscriber, using only calls with a start time."""
    counts = [
        *map(count_of_type, CALL_TYPES),
        F.count_if(F.hour("call_start") < NIGHT_ENDS_AT_HOUR),
    ]
    return (
        calls.filter(has_start())
        .groupBy(F.col("subscribers_id").alias("subscriber_id"))
        .agg(
            *((count / F.count("*")).alias(name) for name, count in zip(SHARES, counts))
        )
        .join(subscriber_log.select("subscriber_id").distinct(), "subscriber_id")
    )


def fit_segments(shares: DataFrame, segments: int = 4) -> DataFrame:
    """Add each subscriber's k-means `segment` and `centre_distance`, the Euclidean distance to its centroid."""
    clustered = _with_segment(materialize(shares), segments)
    centroids = clustered.groupBy("segment").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in SHARES)
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in SHARES)
    # Safe to broadcast: there is only one centroid per segment.
    return clustered.join(F.broadcast(centroids), "segment").selectExpr(
        *shares.columns, "segment", f"sqrt({squared_distance}) AS centre_distance"
    )


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign subscribers to four behaviour segments, with their shares and distance to the segment centroid.

    Segments are fitted with k-means on the shares of the four call types and of night calls. Segment IDs
    are arbitrary.
    """
    return fit_segments(
        behaviour_shares(*read_tables(spark, data_dir, "hot_calls", "subscriber_log"))
    )


def _with_segment(shares: DataFrame, segments: int) -> DataFrame:
    points = materialize(shares.groupBy(*SHARES).count())
    if points.count() <= segments:
        # MLlib fails with fewer points than clusters, so assign each point to its own cluster.
        assignments = points.select(
            *SHARES, (F.row_number().over(Window.orderBy(*SHARES)) - 1).alias("segment")
        )
        return shares.join(assignments, list(SHARES))
    features = array_to_vector(F.array(*SHARES)).alias("features")
    weighted = points.select(features, "count")
    models = run_concurrently(
        *(
            functools.partial(_fit_kmeans, weighted, segments, seed)
            for seed in range(_NUM_RESTARTS)
        )
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        shares.select("*", features)
    )


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    # Each init step adds at least one centroid, so this is enough to reach `segments` even with few distinct points.
    init_steps = max(segments - 1, 2)
    return KMeans(
        k=segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        initSteps=init_steps,
        maxIter=100,
    ).fit(points)
