"""Cosine nearest-neighbour search using one vantage-point tree per shard (Yianilos, 1993).

Cosine similarity ranks vectors the same way as Euclidean distance between unit vectors, which
satisfies the triangle inequality. Vectors are sharded by a hash that includes their id, so
duplicate embeddings spread across shards. Each task searches one shard's tree for one block of
queries, and the per-shard top-k results are merged.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from shelfclock.operators.skew import repartition_for_parallelism
from shelfclock.sources.parquet import materialize

# Tolerances well above the floating-point error of a cosine, or of a distance derived from one.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6


@dataclass(frozen=True)
class VantageIndex:
    """Materialized vantage-point trees, one per ``shard`` and ``dimension``, indexed by ``position``.

    A subtree is a range of positions. If its first row has a ``radius``, that row is the vantage
    point; the first half of the remaining rows lie within the radius and the second half outside.
    """

    table: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 16_384, leaf_rows: int = 128
    ) -> "VantageIndex":
        """Index each ``embedding`` by its ``vec_id``, in shards of about ``shard_rows`` rows.

        Rows with a null id are dropped, as are vectors that are null, zero or contain a null or
        non-finite value. Rows are deduplicated before indexing. Other columns are ignored.
        """
        num_shards = max(1, math.ceil(vectors.count() / shard_rows))
        sharded = _filter_valid_vectors(vectors).withColumn(
            "shard", _hash_bucket(num_shards)
        )
        trees = sharded.groupBy("shard", "dimension").applyInArrow(
            lambda shard: _build_tree(shard, leaf_rows),
            "vec_id long, embedding array<double>, dimension int, shard int, "
            "position long, radius double",
        )
        return cls(materialize(trees), num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        relaxation: float = 2.0,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        A subtree is pruned unless it could contain a vector ``relaxation`` times closer than the
        current kth neighbour. Each result's distance is therefore within that factor of the true
        neighbour's at the same rank, and a value of 1 gives an exact search.

        Queries are validated the same way as indexed rows. A query's candidates are all vectors of
        the same dimension with a different id; it gets fewer than ``k`` results only if there are
        fewer candidates. Ties are broken by the smaller id. The result is empty if the queries or
        the index are empty.
        """
        if relaxation < 1 or k < 1:
            raise ValueError("k and the relaxation must be at least 1")
        num_blocks = max(1, math.ceil(queries.count() / block_rows))
        group_keys = "shard", "block", "dimension"

        def replicate_and_group(df: DataFrame, col_name: str, num_copies: int):
            replicated = df.withColumn(
                col_name, explode(sequence(lit(0), lit(num_copies - 1)))
            )
            return repartition_for_parallelism(replicated, *group_keys).groupBy(
                *group_keys
            )

        valid_queries = _filter_valid_vectors(queries).withColumn(
            "block", _hash_bucket(num_blocks)
        )
        candidates = (
            replicate_and_group(self.table, "block", num_blocks)
            .cogroup(replicate_and_group(valid_queries, "shard", self.shards))
            .applyInArrow(
                lambda tree, block: _search_tree(tree, block, k, relaxation),
                "query_id long, vec_id long, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    # Spark sorts NaN above infinity, so the upper bound below also rejects NaN.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return (
        vectors.where(
            isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
        )
        .select(col("vec_id").cast("long"), vector, size(vector).alias("dimension"))
        .distinct()
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_buckets)).cast("int")


def _to_matrix_and_norms(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Power-of-two scaling is exact and prevents overflow."""
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _child_ranges(start: int, stop: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + stop) // 2
    return (start + 1, middle), (middle, stop)


def _build_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors, norms = _to_matrix_and_norms(shard)
    unit_vectors = vectors / norms[:, None]
    order = np.arange(len(shard))
    radii = np.full(len(shard), np.nan)
    subtrees = [(0, len(shard))]
    while subtrees:
        start, stop = subtrees.pop()
        if stop - start > max(leaf_rows, 2):
            # The last row is furthest from the parent's vantage point, so its distances vary most.
            vantage = order[stop - 1]
            others = order[start : stop - 1]
            distances = _cosine_to_distance(
                unit_vectors[others] @ unit_vectors[vantage]
            )
            by_distance = np.argsort(distances, kind="stable")
            order[start:stop] = np.append(vantage, others[by_distance])
            radii[start] = distances[by_distance[len(others) // 2]]
            subtrees += _child_ranges(start, stop)
    tree = shard.take(order).append_column("position", pa.array(np.arange(len(order))))
    return tree.append_column("radius", pa.array(radii, from_pandas=True))


def _search_tree(
    tree: pa.Table, block: pa.Table, k: int, relaxation: float
) -> pa.Table:
    """Search the tree for a block of queries: descend to each query's own leaf, then backtrack."""
    query_ids = block["vec_id"].to_numpy()
    scores = np.full((len(block), k), -np.inf)
    ids = np.zeros((len(block), k), np.int64)

    def cosines(queries: np.ndarray, rows: slice, product=np.inner) -> np.ndarray:
        return product(query_vectors[queries], vectors[rows]) / np.outer(
            query_norms[queries], norms[rows]
        )

    def update_top_k(queries: np.ndarray, rows: slice) -> None:
        """Prefilter with a fast product, then rescore with einsum so duplicates get equal scores."""
        queries = queries[
            cosines(queries, rows).max(axis=1) >= scores[queries, -1] - _COSINE_SLACK
        ]
        new_scores = cosines(queries, rows, partial(np.einsum, "qd,nd->qn"))
        new_scores[query_ids[queries, None] == vec_ids[rows]] = -np.inf
        all_scores = np.hstack([scores[queries], new_scores])
        all_ids = np.hstack(
            [ids[queries], np.broadcast_to(vec_ids[rows], new_scores.shape)]
        )
        top_k = (
            np.arange(len(queries))[:, None],
            np.lexsort((all_ids, -all_scores))[:, :k],
        )
        scores[queries], ids[queries] = all_scores[top_k], all_ids[top_k]

    def visit(
        start: int, stop: int, queries: np.ndarray, bound: np.ndarray, first_pass: bool
    ) -> None:
        """Search a subtree. ``bound`` is each query's minimum distance to it, negative if inside."""
        search_radius = (
            _cosine_to_distance(scores[queries, -1]) / relaxation + _DISTANCE_SLACK
        )
        is_active = bound < 0 if first_pass else bound <= search_radius
        queries = queries[is_active]
        bound = bound[is_active]
        if not len(queries):
            return
        is_leaf = np.isnan(radii[start])
        update_top_k(
            queries[(bound < 0) == first_pass],
            slice(start, stop if is_leaf else start + 1),
        )
        if not is_leaf:
            margin = (
                _cosine_to_distance(cosines(queries, slice(start, start + 1))[:, 0])
                - radii[start]
            )
            far_bound = np.maximum(bound, np.abs(margin))
            for child, is_near_side in zip(
                _child_ranges(start, stop), (margin < 0, margin >= 0)
            ):
                visit(
                    *child,
                    queries,
                    np.where(is_near_side, bound, far_bound),
                    first_pass,
                )

    if len(tree) and len(block):
        tree = tree.sort_by("position")
        vec_ids = tree["vec_id"].to_numpy()
        radii = tree["radius"].to_numpy()
        (vectors, norms), (query_vectors, query_norms) = _to_matrix_and_norms(
            tree
        ), _to_matrix_and_norms(block)
        for first_pass in (True, False):
            visit(
                0,
                len(tree),
                np.arange(len(block)),
                np.full(len(block), -1.0),
                first_pass,
            )
    query, rank = np.nonzero(scores > -np.inf)
    return pa.table(
        {
            "query_id": query_ids[query],
            "vec_id": ids[query, rank],
            "score": scores[query, rank],
        }
    )
