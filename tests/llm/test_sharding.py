import random
from collections import Counter

import numpy as np
import pyarrow as pa

from shelfclock.llm.sharding import assign_shards, approve_moves, build_edges_by_key
from tests.llm.corpus import table

ROWS = "doc_id long, size long, copy_of long"
LINKS = "a long, b long"


def get_shard_sizes(assignments: list, num_shards: int) -> list[int]:
    """Return the total size of each shard, asserting that its slots are contiguous."""
    shard_rows = [
        [row for row in assignments if row.shard == shard]
        for shard in range(num_shards)
    ]
    assert sum(map(len, shard_rows)) == len(assignments)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shard_rows
    )
    return [sum(max(row.size or 0, 0) for row in rows) for rows in shard_rows]


def test_full_shards_can_swap_without_exceeding_capacity():
    moves = {
        "shard": [0, 1, 2, 2],
        "target": [1, 0, 1, 0],
        "gain": [1, 1, 0, 0],
        "lot": [0] * 4,
    }
    approved = approve_moves(
        pa.table(moves | {"size": [30, 28, 5, 3]}), np.full(3, 100.0), 102
    )
    assert sorted(approved["size"].to_pylist()) == [3, 28, 30]


def test_label_propagation_keeps_edge_cut_low(spark):
    rng = random.Random(0)
    rows = [(n, rng.randint(5, 15)) for n in range(500)]
    edges = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(400) for _ in range(5)
    ]
    assignments = assign_shards(
        table(spark, rows, ROWS), table(spark, edges, LINKS), 4, max_rounds=6
    )
    assignments = assignments.collect()
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    sizes = get_shard_sizes(assignments, 4)
    # Random shard assignment would cut 75% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.25 * len(edges)
    assert max(sizes) <= 1.03 * sum(sizes) / 4


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark):
    rows = [(n, 10, 0) for n in range(300)] + [
        (n, n % 20, n // 3) for n in range(300, 420)
    ]
    rows += [(n, n % 20, n) for n in range(420, 900)]
    rows += [
        (None, 7, 100),
        (None, 7, 100),
        (301, 1, 100),
        (1000, None, None),
        (1001, -5, 1001),
    ]
    docs_df = table(spark, rows, ROWS)
    invalid_edges_df = table(
        spark, [(500, 77_777), (None, 501), (502, 502)], LINKS
    ).select("a", "b")
    assignments = assign_shards(
        docs_df, build_edges_by_key(docs_df, "copy_of").union(invalid_edges_df), 4
    ).collect()

    assert Counter(row[:3] for row in assignments) == Counter(rows)
    assert {row.row for row in assignments} == {"clash"}
    sizes = get_shard_sizes(assignments, 4)
    assert max(sizes) <= 1.02 * sum(sizes) / 4
    shards_per_group = Counter(
        group for group, _ in {(row.copy_of, row.shard) for row in assignments}
    )
    assert (
        shards_per_group[0] > 1
        and sum(shards_per_group[group] == 1 for group in range(101, 140)) >= 35
    )
    assert len({row.shard for row in assignments if row.doc_id == 301}) == 1


def test_empty_input_returns_empty_output(spark):
    assert assign_shards(table(spark, [], ROWS), table(spark, [], LINKS), 8).isEmpty()
