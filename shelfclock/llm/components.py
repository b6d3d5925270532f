"""Connected components by iterative graph contraction.

Each round range-partitions the edges into partitions of bounded size, so high-degree nodes do not
cause skew. Each task contracts the components within its partition. Nodes that appear in several
partitions connect the local roots, and that smaller graph is the input to the next round. Roots
are chosen at random, so the number of rounds is logarithmic in the node count, even for a chain.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode

from shelfclock.llm.arrays import splitmix64
from shelfclock.sources.parquet import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` that has an edge to its component's ``root``, a member of that component.

    ``edges`` has integer columns ``a`` and ``b``. Self-loops and null endpoints are ignored.
    """
    edges = edges.filter(col("a") != col("b")).select(
        *(col(endpoint).cast("long") for endpoint in "ab")
    )
    edges = materialize(edges.distinct())
    contractions = []
    while n_edges := edges.count():
        symmetric_edges = edges.union(edges.select("b", "a"))
        partitioned = symmetric_edges.repartitionByRange(
            math.ceil(2 * n_edges / links_per_task), "a", "b"
        )
        local_roots = partitioned.mapInArrow(
            partial(_contract_edges, len(contractions)), "node long, root long"
        )
        merged = materialize(
            local_roots.groupBy("node").agg(
                F.min("root").alias("a"), collect_set("root").alias("all")
            )
        )
        contractions.append(merged.select("node", col("a").alias("root")))
        root_edges = merged.select("a", explode("all").alias("b"))
        edges = materialize(root_edges.filter(col("a") != col("b")).distinct())
    return (
        reduce(_resolve_roots, reversed(contractions))
        if contractions
        else edges.toDF("node", "root")
    )


def _resolve_roots(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace the roots of an earlier round with the final roots assigned by later rounds."""
    joined = earlier.join(later.toDF("root", "final"), "root", "left")
    return joined.select("node", coalesce("final", "root").alias("root"))


def _contract_edges(
    round_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.hstack(edge_arrays).ravel()
    priority = splitmix64(splitmix64(endpoints) ^ round_no)
    _, first_idx, local_ids = np.unique(
        priority, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    edges = local_ids.reshape(2, -1)
    parent = np.arange(len(first_idx))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
