"""Sharding by balanced label propagation (after Ugander and Backstrom, 2013).

Documents with edges are first distributed evenly. Each round joins them to their neighbours'
labels and proposes moving each to the shard that holds most of its neighbours. Moves are approved
subject to shard capacity. Documents without edges are assigned last, to balance the shards.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfclock.functions.numeric import sum_or_zero
from shelfclock.operators.joins import join_salted
from shelfclock.operators.running import running_totals_by_block
from shelfclock.operators.skew import in_hot_group
from shelfclock.sources.parquet import materialize, release_materialized

# Moves are approved in buckets. This is the approximate count per gain across all shard pairs.
_NUM_MOVE_BUCKETS = 1 << 14
_MOVE_KEYS = ["shard", "target", "gain", "lot"]


def build_edges_by_key(df: DataFrame, key: str) -> DataFrame:
    """Build edges (``a``, ``b``) from the minimum ``doc_id`` of each ``key`` group to its members."""
    group_stats = df.groupBy(key).agg(
        F.min("doc_id").alias("a"), count("*").alias("members")
    )
    groups = group_stats.filter(col("members") > 1)
    members = df.select(key, col("doc_id").alias("b"))
    return join_salted(members, groups, key, in_hot_group(df, [key])).select("a", "b")


def assign_shards(
    df: DataFrame,
    edges: DataFrame,
    num_shards: int,
    imbalance_tolerance: float = 0.02,
    max_rounds: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within that shard.

    ``df`` must have ``doc_id`` and ``size``. ``edges`` holds pairs of ids ``a`` and ``b`` that
    should be co-located. No move takes a shard more than ``imbalance_tolerance`` above the mean
    size, so a group too large for one shard is split across several. Ties are broken by hash, and
    the result does not depend on partitioning.

    Edges are undirected and deduplicated; self-loops and edges to null or unknown ids are ignored.
    Rows that share a connected id move together, and each gets its own slot. A null id has no
    edges, and a null or negative size counts as 0. Empty input returns an empty result. Other
    columns are carried through the shuffles, so drop text columns first. Existing ``shard`` and
    ``slot`` columns are replaced.
    """
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    row_struct = struct("*").alias("row")
    df = materialize(df.drop("shard", "slot").select("doc_id", size, row_struct))
    total_size, row_count = df.agg(sum_or_zero(col("size")), count("*")).first()
    edges = edges.select("a", "b").filter(col("a") != col("b"))
    symmetric_edges = materialize(
        edges.union(edges.select("b", "a")).distinct().toDF("doc_id", "other")
    )

    vertices = df.groupBy("doc_id").agg(F.sum("size").alias("size"))
    vertices = materialize(
        vertices.join(symmetric_edges.select("doc_id").distinct(), "doc_id")
    )
    labels = _fill_shards(vertices, np.zeros(num_shards), seed)
    capacity = (1 + imbalance_tolerance) * total_size / num_shards
    labels = _propagate_labels(
        labels, symmetric_edges, num_shards, capacity, max_rounds, seed
    )

    labelled = materialize(df.join(labels.select("doc_id", "shard"), "doc_id", "left"))
    assigned = labelled.filter(isnotnull("shard"))
    # Assign small documents last to correct the imbalance left by the large ones.
    is_large = col("size") > total_size / max(row_count, 1)
    for size_filter in (is_large, ~is_large):
        unassigned = labelled.filter(isnull("shard") & size_filter).drop("shard")
        assigned = assigned.unionByName(
            _fill_shards(unassigned, _compute_shard_loads(assigned, num_shards), seed)
        )
    numbered = running_totals_by_block(
        assigned, ["shard"], _random_sort_keys(assigned, seed), {"n": lit(1)}
    )
    return numbered.select("row.*", "shard", (col("n") - 1).alias("slot"))


def approve_moves(buckets: pa.Table, loads: np.ndarray, capacity: float) -> pa.Table:
    """Return the buckets approved to move their ``size`` from ``shard`` to ``target``.

    All moves start as approved so that full shards can swap documents. While a shard would exceed
    both its capacity and its current load, its incoming bucket with the lowest ``gain`` is rejected.
    """
    buckets = buckets.sort_by(
        [("gain", "descending"), *((name, "ascending") for name in _MOVE_KEYS[::-1])]
    )
    source, target, size = (
        buckets[name].to_numpy() for name in ("shard", "target", "size")
    )
    excess = np.minimum(loads - capacity, 0)
    excess += np.bincount(target, size, len(loads)) - np.bincount(
        source, size, len(loads)
    )
    incoming = defaultdict(list)
    for bucket, shard in enumerate(target):
        incoming[shard].append(bucket)
    is_approved = np.ones(len(buckets), bool)
    while excess[most_overloaded := excess.argmax()] > 0.5:
        bucket = incoming[most_overloaded].pop()
        is_approved[bucket] = False
        excess[most_overloaded] -= size[bucket]
        excess[source[bucket]] += size[bucket]
    return buckets.filter(is_approved)


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    max_rounds: int,
    seed: int,
) -> DataFrame:
    """Run up to ``max_rounds``, stopping once no move is proposed or none is approved for three rounds."""
    idle_rounds = 0
    is_hot_key = in_hot_group(edges, ["other"])
    for round_no in range(max_rounds):
        round_hash = xxhash64("doc_id", lit(seed), lit(round_no))
        neighbour_labels = labels.select(col("doc_id").alias("other"), "shard")
        neighbours = join_salted(edges, neighbour_labels, "other", is_hot_key)
        proposals = materialize(
            _propose_moves(
                labels,
                neighbours,
                round_hash,
                round_no,
                max(1, _NUM_MOVE_BUCKETS // num_shards**2),
            )
        )
        if proposals.isEmpty():
            break
        eligible = proposals.filter("has_turn")
        buckets = (
            eligible.groupBy(_MOVE_KEYS).agg(F.sum("size").alias("size")).toArrow()
        )
        approved = approve_moves(
            buckets, _compute_shard_loads(labels, num_shards), capacity
        ).select(_MOVE_KEYS)
        idle_rounds = 0 if len(approved) else idle_rounds + 1
        if idle_rounds == 3:
            break
        moves = eligible.join(
            broadcast(labels.sparkSession.createDataFrame(approved)), _MOVE_KEYS
        )
        moved = labels.join(moves.select("doc_id", "target"), "doc_id", "left")
        shard = coalesce("target", "shard").alias("shard")
        previous_labels = labels
        labels = materialize(moved.select("doc_id", "size", shard))
        release_materialized(previous_labels, proposals)
    return labels


def _propose_moves(
    labels: DataFrame,
    neighbours: DataFrame,
    round_hash: Column,
    round_no: int,
    num_buckets: int,
) -> DataFrame:
    """Propose moves that reduce the edge cut; ``gain`` is the floored log2 of the reduction.

    ``neighbours`` has one row per edge, with the ``other`` document and its ``shard``. Neighbours
    that move in the same round can simply swap shards and oscillate. To limit this, documents whose
    id is above all their neighbours' are eligible in even rounds, those below all in odd rounds,
    and the rest pseudorandomly by ``round_hash``.
    """
    votes = neighbours.groupBy("doc_id", col("shard").alias("target")).agg(
        count("*").alias("votes"),
        count_if(col("other") < col("doc_id")).alias("from_below"),
    )
    current_shard_votes = sum_or_zero(when(col("target") == col("shard"), col("votes")))
    is_eligible = (
        when(F.sum("from_below") == F.sum("votes"), round_no % 2 == 0)
        .when(F.sum("from_below") == 0, round_no % 2 == 1)
        .otherwise(round_hash < 0)
    )
    return (
        votes.join(labels, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            max_by("target", struct("votes", xxhash64(round_hash, "target"))).alias(
                "target"
            ),
            floor(log2(F.max("votes") - current_shard_votes)).alias("gain"),
            is_eligible.alias("has_turn"),
        )
        .filter(isnotnull("gain"))
        .withColumn("lot", pmod(round_hash, lit(num_buckets)))
    )


def _compute_shard_loads(assigned: DataFrame, num_shards: int) -> np.ndarray:
    sizes = dict(assigned.groupBy("shard").sum("size").collect())
    return np.array([sizes.get(shard, 0) for shard in range(num_shards)], float)


def _random_sort_keys(df: DataFrame, seed: int) -> Sequence[Column | str]:
    return [xxhash64("doc_id", lit(seed)), *df.drop("shard").columns]


def _fill_shards(df: DataFrame, loads: np.ndarray, seed: int) -> DataFrame:
    """Assign rows in pseudorandom order to equalize the least loaded shards (water-filling)."""
    total_size = df.agg(sum_or_zero(col("size"))).first()[0]
    target_load = np.min(
        (total_size + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    )
    bounds = lit(np.cumsum(np.maximum(target_load - loads, 0)))
    with_offsets = running_totals_by_block(
        df, [], _random_sort_keys(df, seed), {"end": col("size")}
    )
    shard_index = F.size(
        F.filter(bounds, lambda bound: bound <= col("end") - col("size") / 2)
    )
    shard = least(shard_index, lit(len(loads) - 1)).alias("shard")
    return materialize(with_offsets.select(*df.columns, shard))
