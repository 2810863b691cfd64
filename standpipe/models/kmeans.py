"""Deterministic k-means whose result does not depend on input partitioning.

Spark's k-means uses a random initialization that depends on the partitioning. This implementation
initializes from equal-sized buckets of points ordered by coordinate sum. Most iterations run on a
coarse grid of bounded size, so only the last few have to scan the full dataset.
"""

import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import euclidean_distance
from standpipe.operators.ordering import SlicedOrder
from standpipe.operators.reshape import collect_bounded
from standpipe.workspace import materialize

# The grid phase only provides initial centroids, so it does not need to converge.
MAX_GRID_ITERATIONS = 200

# Points within this distance of their centroid equal it up to floating-point error.
EPSILON = 1e-6

Centroid = Sequence[float]


def cluster_points(
    points_df: DataFrame,
    key: str,
    num_clusters: int,
    dimensions: int,
    cell_size: float = 4.0,
    tolerance: float = 0.4,
) -> DataFrame:
    """Add each point's ``cluster``, its centroid (``centre``) and the ``distance`` to it.

    Points have a ``name`` and a ``position`` in a bounded space, and are clustered separately for
    each value of the low-cardinality ``key``. Every point is assigned to a nearest centroid, and
    every centroid is within ``tolerance`` of its cluster mean on every axis. No cluster is empty;
    there are fewer than ``num_clusters`` only if there are fewer distinct positions. Clusters are
    numbered by the coordinate sum of their centroid.

    No iteration limit is needed: each iteration reduces the sum of squared distances, so centroids
    repeat only if the distance between two positions is too small to represent as a double. Such
    positions are treated as identical.
    """
    if tolerance < 2 * EPSILON:
        raise ValueError(f"tolerance must be at least {2 * EPSILON}")
    points_df = materialize(points_df)
    centroids = _initialize_centroids(
        points_df, key, num_clusters, dimensions, cell_size
    )
    target_k = dict.fromkeys(centroids, num_clusters)
    history = {group: [] for group in centroids}
    while True:
        assigned_df = _assign_clusters(points_df, key, centroids, dimensions)
        stats_df = assigned_df.groupBy(key, "cluster").agg(
            _mean_position(dimensions).alias("mean"),
            F.min("position").alias("least"),
            F.max("position").alias("greatest"),
            F.max(F.struct("distance", "position")).alias("farthest"),
        )
        stats_by_group = {group: [] for group in centroids}
        for row in sorted(stats_df.collect()):
            stats_by_group[row[key]].append(row)
        updated_centroids = {}
        for group, stats in stats_by_group.items():
            if _has_converged(centroids[group], stats, target_k[group], tolerance):
                continue
            if centroids[group] in history[group]:
                target_k[group] = len(stats)
            history[group].append(centroids[group])
            updated_centroids[group] = _update_centroids(stats, target_k[group])
        if not updated_centroids:
            return assigned_df
        centroids |= updated_centroids


def _mean_position(dimensions: int) -> Column:
    # Sum as decimals because sums of doubles depend on the order of addition.
    sums = [
        F.sum(F.col("position")[axis].cast("decimal(18, 9)"))
        for axis in range(dimensions)
    ]
    return F.array(*[total.cast("double") / F.count("*") for total in sums])


def _initialize_centroids(
    points_df: DataFrame, key: str, num_clusters: int, dimensions: int, cell_size: float
) -> dict[str, list[Centroid]]:
    sum_order = SlicedOrder([key], ["sum", "name"])
    summed_df = points_df.withColumn(
        "sum", sum(F.col("position")[axis] for axis in range(dimensions))
    )
    ranked_df = sum_order.numbered(
        sum_order.overall(summed_df, "size", F.count("*")), "number"
    )
    cells_df = ranked_df.groupBy(
        F.col(key).alias("key"),
        F.floor((F.col("number") - 1) * num_clusters / F.col("size")).alias("start"),
        F.transform("position", lambda x: F.floor(x / cell_size))
        .cast("string")
        .alias("cell"),
    ).agg(F.count("*").alias("weight"), _mean_position(dimensions).alias("mean"))
    centroids_df = cells_df.groupBy("key").applyInPandas(
        _fit_grid_centroids, "key string, centres array<array<double>>"
    )
    return {
        row.key: _sort_centroids(row.centres)
        for row in collect_bounded(centroids_df, "sets to cluster")
    }


def _fit_grid_centroids(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["start", "cell"])
    means = np.stack(cells["mean"])
    weights = cells["weight"].to_numpy()
    labels = cells["start"].to_numpy()
    for _ in range(MAX_GRID_ITERATIONS):
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.stack(
            [np.average(means[mask], 0, weights[mask]) for mask in cluster_masks]
        )
        prev_labels, labels = labels, np.square(means[:, None] - centroids).sum(
            axis=2
        ).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    return pd.DataFrame(
        {"key": [cells["key"].iloc[0]], "centres": [centroids.tolist()]}
    )


def _assign_clusters(
    points_df: DataFrame,
    key: str,
    centroids: dict[str, list[Centroid]],
    dimensions: int,
) -> DataFrame:
    centroid_map = F.from_json(
        F.lit(json.dumps(centroids)), "map<string, array<array<double>>>"
    )
    candidates = F.transform(
        centroid_map[F.col(key)],
        lambda centroid, index: F.struct(
            euclidean_distance(F.col("position"), centroid, dimensions).alias(
                "distance"
            ),
            (index + 1).alias("cluster"),
            centroid.alias("centre"),
        ),
    )
    return points_df.withColumn("nearest", F.array_min(candidates)).select(
        *points_df.columns, "nearest.*"
    )


def _has_converged(
    centroids: list[Centroid], stats: list[Row], num_clusters: int, tolerance: float
) -> bool:
    can_split = len(stats) < num_clusters and any(
        row.least != row.greatest for row in stats
    )
    if can_split or len(stats) < len(centroids):
        return False
    return np.allclose([row.mean for row in stats], centroids, rtol=0, atol=tolerance)


def _update_centroids(stats: list[Row], num_clusters: int) -> list[Centroid]:
    """Return the cluster means, adding the farthest point as a centroid if there are too few."""
    centroids = [
        row.least if row.farthest.distance < EPSILON else row.mean for row in stats
    ]
    splittable = [row for row in stats if row.least != row.greatest]
    if splittable and len(centroids) < num_clusters:
        widest = max(splittable, key=lambda row: row.farthest)
        is_within_epsilon = widest.farthest.distance < EPSILON
        centroids.append(
            widest.greatest if is_within_epsilon else widest.farthest.position
        )
    return _sort_centroids(centroids)


def _sort_centroids(centroids: list[Centroid]) -> list[Centroid]:
    return sorted(centroids, key=lambda centroid: (sum(centroid), centroid))
