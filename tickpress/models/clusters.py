"""Cluster companies by their typical price volatility."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.functions.expressions import nested_literal
from tickpress.operators.bars import compute_percent_moves
from tickpress.operators.shaping import collect_if_small
from tickpress.session import materialize

_FEATURE_COLUMNS = ["range_pct", "move_pct"]
_MAX_RESTARTS = 10

_log = logging.getLogger(__name__)


def compute_median_volatility(spreads: DataFrame, min_days: int = 5) -> DataFrame:
    """Return each company's median absolute move and median range, as a percentage of the open price."""
    valid_days = compute_percent_moves(spreads).filter(
        F.isnotnull("company") & (F.col("low_price") > 0) & (F.col("high_price") > 0)
    )
    medians = valid_days.groupBy("company").agg(
        F.count("*").alias("days"),
        F.median(F.abs("move_pct")).alias("move_pct"),
        F.median(100 * F.col("high_min_difference") / F.col("open_price")).alias(
            "range_pct"
        ),
    )
    return medians.filter(F.col("days") >= min_days).drop("days")


def cluster_by_volatility(volatility: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Add `cluster_no` using k-means on `range_pct` and `move_pct`. Cluster 1 is the least volatile."""
    volatility = materialize(volatility)
    distinct_points = collect_if_small(
        volatility.select(_FEATURE_COLUMNS).distinct(), num_clusters
    )
    centroids = sorted(
        map(
            list,
            (
                _fit_k_means(volatility, num_clusters)
                if distinct_points is None
                else distinct_points
            ),
        )
    )

    def squared_distance(centroid):
        return sum(
            (F.col(feature) - centroid[i]) ** 2
            for i, feature in enumerate(_FEATURE_COLUMNS)
        )

    distances = F.transform(
        nested_literal(centroids, "array<array<double>>"), squared_distance
    )
    return volatility.withColumn(
        "cluster_no", F.array_position(distances, F.array_min(distances)).cast("int")
    )


def _fit_k_means(volatility: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return the k-means centroids, retrying with a new seed if a cluster is empty or most variance is unexplained."""
    points = volatility.select(
        array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features")
    )
    total_sum_of_squares = volatility.agg(
        F.count("*") * sum(F.var_pop(feature) for feature in _FEATURE_COLUMNS)
    ).first()[0]
    attempts = []
    for seed in range(_MAX_RESTARTS):
        model = KMeans(
            k=num_clusters, seed=seed, tol=1e-9, maxIter=200, initSteps=3
        ).fit(points)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        cost = model.summary.trainingCost
        attempts.append(
            (
                num_empty_clusters,
                cost,
                [centroid.tolist() for centroid in model.clusterCenters()],
            )
        )
        if not num_empty_clusters and cost <= total_sum_of_squares / 2:
            break
    else:
        _log.warning(
            "None of %d starts gave %d clusters that explain half the variance",
            _MAX_RESTARTS,
            num_clusters,
        )
    return min(attempts)[-1]
