import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfclock.llm.components import connected_components
from shelfclock.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    make_documents_df,
    lowercase_words,
    edge_case_documents,
    generate_text,
    table,
)
from tests.support.compare import assert_rows


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    words = lowercase_words(text)
    shingles = (
        [words[n : n + 4] for n in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def reference_groups(fingerprints) -> set[frozenset]:
    groups = set()
    for fingerprint in fingerprints:
        matching_groups = {
            g
            for g in groups
            if any(((fingerprint ^ other) % 2**64).bit_count() <= 4 for other in g)
        }
        groups = groups - matching_groups | {
            frozenset([fingerprint]).union(*matching_groups)
        }
    return groups


def group_by_root(roots_df) -> set[frozenset]:
    nodes_by_root = {}
    for node, root in roots_df.collect():
        nodes_by_root.setdefault(root, set()).add(node)
    assert all(root in nodes for root, nodes in nodes_by_root.items())
    return set(map(frozenset, nodes_by_root.values()))


def test_masks_cover_all_four_bit_differences_and_two_levels_bound_bucket_size():
    masks = build_covering_masks(4)
    for fixed_mask in (0, masks[0], masks[-1]):
        free_bits = [
            to_signed_int64(1 << bit) for bit in range(64) if not fixed_mask >> bit & 1
        ]
        differences = np.array(list(combinations(free_bits, 4))).sum(axis=1)
        is_disjoint = [
            differences & mask == 0 for mask in build_covering_masks(4, fixed_mask)
        ]
        assert np.any(is_disjoint, axis=0).all()
    refined_masks = [
        refined % 2**64 for mask in masks for refined in build_covering_masks(4, mask)
    ]
    assert min(mask.bit_count() for mask in refined_masks) >= 48


@pytest.mark.parametrize("crowded_bucket", [4096, 8])
def test_components_match_reference_with_and_without_bucket_splitting(
    spark, crowded_bucket
):
    rng, fingerprints = random.Random(1), {0, -1}
    for size in (200, *[6] * 60):
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            cluster.append(rng.choice(cluster[:4]) ^ flip_mask)
        fingerprints.update(map(to_signed_int64, cluster))
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long").select(
        "fingerprint"
    )
    roots_df = connected_components(
        build_fingerprint_edges(fingerprints_df, 4, crowded_bucket)
    )
    assert group_by_root(roots_df) == {
        group for group in reference_groups(fingerprints) if len(group) > 1
    }


def test_path_and_star_graphs_spanning_tasks_each_form_one_component(spark):
    path, star = range(1500), range(2000, 3000)
    edges = [*zip(path, path[1:]), *((star[0], node) for node in star), (5000, None)]
    roots_df = connected_components(
        table(spark, edges, "a long, b long"), links_per_task=600
    )
    assert group_by_root(roots_df) == {frozenset(path), frozenset(star)}


def test_grouping_and_deduplication_match_reference_on_edge_cases(spark):
    rows = edge_case_documents() + [
        (20, generate_text(1, 40_000) + " more"),
        (21, "ONE"),
        (22, generate_text(4, 60)),
    ]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = reference_groups(fingerprints)

    def get_component_id(fingerprint: int) -> int | None:
        (group,) = (group for group in groups if fingerprint in group)
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in group and row[0] is not None
        ]
        return min(ids, default=None)

    docs_df = make_documents_df(spark, rows)
    groups_df = near_duplicate_groups(docs_df).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows(
        groups_df,
        [(row[0], fp, get_component_id(fp)) for row, fp in zip(rows, fingerprints)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "times"),
        [(get_component_id(min(g)), "clash") for g in groups],
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
