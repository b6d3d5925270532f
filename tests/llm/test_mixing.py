from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfclock.llm import mixing
from shelfclock.llm.mixing import (
    allocate_capped_targets,
    round_robin_weights,
    mix_sources,
    permute,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    words,
)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_permutation_contains_each_index_once(size):
    index = np.arange(size)
    perm_a, perm_b = (
        permute(index, np.full(size, size), np.full(size, key)) for key in (5, 99)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(index)
    assert size < 17 or (perm_a != perm_b).mean() > 0.5


def test_excess_from_capped_sources_is_redistributed_within_limits():
    weights = np.array([5.0, 2, 1, 0])
    limits = np.array([10, 50, 100, 100])
    assert allocate_capped_targets(weights, limits, 100).tolist() == [10, 50, 40, 0]
    assert allocate_capped_targets(weights, limits, 999).tolist() == [10, 50, 100, 0]


def test_mix_meets_targets_with_full_blocks_on_edge_cases(spark):
    rows = edge_case_documents(3000) + [
        (n, generate_text(n, n), "books") for n in range(20, 90)
    ]
    docs = make_documents_df(spark, rows + [(99, "", "void")])
    settings = {"budget": 1.5, "block_words": 16, "shard_blocks": 20}
    mix = mix_sources(docs, round_robin_weights(5, 2, 1), **settings)
    allocations = mix.taken().collect()
    spans = sorted(mix.spans.collect())

    expected_sizes = Counter((row[0], len(words(row[1]))) for row in rows) + Counter(
        [(99, 0)]
    )
    assert Counter((row.doc_id, row.size) for row in allocations) == expected_sizes
    targets = {row.source: row.target for row in allocations}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in allocations)
    )
    assert targets["books"] == pytest.approx(targets["web"]) and targets[None] == 2 * 70
    for source, target in targets.items():
        assert sum(row.taken for row in allocations if row.source == source) == round(
            target
        )
    assert all(row.size <= row.taken <= 2 * row.size for row in allocations)

    block_lengths = defaultdict(int)
    sample_counts = Counter()
    for span in spans:
        assert span.offset == block_lengths[span.shard, span.slot]
        block_lengths[span.shard, span.slot] += span.words
        sample_counts.update((span.row, span.first_word + n) for n in range(span.words))
    assert max(sample_counts.values()) == 2 and max(block_lengths.values()) == 16
    assert sum(length < 16 for length in block_lengths.values()) <= 2 * len(targets)
    assert all(
        slot == 0 or (shard, slot - 1) in block_lengths for shard, slot in block_lengths
    )

    blocks = {row[:2]: words(row.text) for row in mix.blocks().collect()}
    assert {
        block_key: len(block) for block_key, block in blocks.items()
    } == block_lengths
    long_doc_words = words(rows[5][1])
    for span in (span for span in spans if span.doc_id == 6):
        actual = blocks[span.shard, span.slot][span.offset :]
        assert actual[: span.words] == long_doc_words[span.first_word :][: span.words]

    whole_docs = mix.whole_documents()
    expected = Counter()
    for row in allocations:
        expected[row.doc_id, row.size] += sample_counts[row.row, row.size // 2]
    assert whole_docs.dtypes == docs.dtypes
    assert (
        Counter((row.doc_id, len(words(row.text))) for row in whole_docs.collect())
        == expected
    )

    repartitioned_mix = mix_sources(
        docs.repartition(3), round_robin_weights(5, 2, 1), **settings
    )
    assert sorted(repartitioned_mix.spans.drop("row").collect()) == sorted(
        mix.spans.drop("row").collect()
    )


def test_nothing_is_sampled_from_unweighted_sources_or_empty_input(spark):
    mix = mix_sources(
        make_documents_df(spark, [(1, "a b", "x"), (2, "c d", "y")]), {"y": 1}
    )
    assert dict(mix.taken().select("doc_id", "taken").collect()) == {1: 0, 2: 4}
    assert mix_sources(make_documents_df(spark, []), {}).taken().isEmpty()


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="sources"):
        mix_sources(
            make_documents_df(spark, [(1, "a", "x"), (2, "b", None)]),
            round_robin_weights(1),
        )
