"""Deterministic k-means whose result does not depend on partitioning.

MLlib's k-means samples its initial centroids per partition, can leave clusters empty and runs only
one initialization. This version derives randomness from a hash of each row's key, uses exact
decimal sums, and evaluates several initializations in the same scan. Each iteration is a single
aggregation that returns one row per centroid.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    element_at,
    from_json,
    lit,
    log1p,
    min_by,
    posexplode,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from shelfclock.operators.sampling import DEFAULT_SEED, hash_uniform

MAX_ITERATIONS = 300

Point = list[float]


@dataclass(frozen=True)
class Clustering:
    """One iteration's result: ``seeds`` are the input centroids, ``means`` the updated ones."""

    seeds: list[Point]
    means: list[Point]
    first_keys: list
    cost: float
    # Candidate centroid for an additional cluster; None if every cluster has one distinct point.
    outsider: Point | None

    def next_seeds(self, k: int) -> list[Point]:
        can_add_cluster = len(self.means) < k and self.outsider is not None
        return [*self.means, self.outsider] if can_add_cluster else self.means

    def is_settled(self, k: int, max_shift: float) -> bool:
        same_count = len(self.next_seeds(k)) == len(self.means) == len(self.seeds)
        return same_count and max(map(math.dist, self.seeds, self.means)) <= max_shift


def k_means(
    df: DataFrame,
    key: str,
    features_col: str,
    k: int,
    tolerance: float = 0.001,
    n_init: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's ``cluster`` and its ``distance`` from that cluster's centroid.

    ``features_col`` is an array of doubles. Produces ``k`` clusters, or one per distinct point if
    there are fewer, numbered from 1 in order of their minimum key. No other centroid is closer to
    a row than its own by more than ``tolerance``. Every iteration scans ``df``, so materialize it
    first.
    """
    dimensions = df.agg(F.max(size(features_col))).first()[0]
    if dimensions is None:
        return df.withColumns({"cluster": lit(1), "distance": lit(0.0)})

    centroids_by_run = [[[0.0] * dimensions]] * n_init
    for iteration in range(MAX_ITERATIONS):
        results = _run_iteration(
            df, key, features_col, centroids_by_run, seed + iteration
        )
        best = min(results, key=lambda clustering: clustering.cost)
        # Halve the tolerance because both centroids in a distance comparison may have shifted.
        if best.is_settled(k, tolerance / 2):
            return _assign_clusters(df, col(features_col), best)
        centroids_by_run = [clustering.next_seeds(k) for clustering in results]
    raise RuntimeError(f"the clusters did not settle within {MAX_ITERATIONS} passes")


def _run_iteration(
    df: DataFrame,
    key: str,
    features_col: str,
    centroids_by_run: list[list[Point]],
    seed: int,
) -> list[Clustering]:
    """Assign rows to the nearest centroid in each run. Empty clusters are dropped."""

    def exact_sum(value: Column) -> Column:
        return F.sum(value.cast("decimal(28,14)")).cast("double")

    cost = array_min("costs")
    # k-means++ sampling: the minimum exponential key picks a row weighted by squared distance.
    sampling_key = try_divide(-log1p(-hash_uniform(seed, key, "start")), cost)
    axes = range(len(centroids_by_run[0][0]))
    clusters = (
        df.select(
            key,
            features_col,
            posexplode(_array_literal(centroids_by_run, depth=3)).alias(
                "start", "seeds"
            ),
        )
        .withColumn("costs", _squared_distances(col(features_col), col("seeds")))
        .groupBy("start", array_position("costs", cost).alias("place"))
        .agg(
            array(
                [exact_sum(col(features_col)[axis]) / count("*") for axis in axes]
            ).alias("mean"),
            F.min(key).alias("first_key"),
            exact_sum(cost).alias("cost"),
            when(F.min(features_col) < F.max(features_col), F.min(sampling_key)).alias(
                "clock"
            ),
            min_by(features_col, sampling_key).alias("outsider"),
        )
        .collect()
    )

    def build_clustering(run: int, run_rows: list[Row]) -> Clustering:
        candidates = [
            (row.clock, row.outsider) for row in run_rows if row.clock is not None
        ]
        return Clustering(
            centroids_by_run[run],
            [row.mean for row in run_rows],
            [row.first_key for row in run_rows],
            math.fsum(row.cost for row in run_rows),
            min(candidates)[1] if candidates else None,
        )

    return [
        build_clustering(run, sorted(row for row in clusters if row.start == run))
        for run in range(len(centroids_by_run))
    ]


def _assign_clusters(df: DataFrame, point: Column, clustering: Clustering) -> DataFrame:
    cluster_ids = [
        sorted(clustering.first_keys).index(key) + 1 for key in clustering.first_keys
    ]
    costs = _squared_distances(point, _array_literal(clustering.seeds, depth=2))
    nearest_index = array_position(costs, array_min(costs)).cast("int")
    squared_distance = element_at(
        _squared_distances(point, _array_literal(clustering.means, depth=2)),
        nearest_index,
    )
    return df.withColumns(
        {
            "cluster": element_at(lit(cluster_ids), nearest_index),
            "distance": sqrt(squared_distance),
        }
    )


def _squared_distances(point: Column, centroids: Column) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        diffs = zip_with(point, centroid, lambda x, y: x - y)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(centroids, squared_distance_to)


def _array_literal(values: list, depth: int) -> Column:
    """Encode nested lists of doubles as one literal, so iterations reuse the generated code."""
    return from_json(lit(json.dumps(values)), "array<" * depth + "double" + ">" * depth)
