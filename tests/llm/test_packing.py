import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfclock.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from shelfclock.llm.packing_plan import plan_packing
from shelfclock.llm.subwords import (
    DEFAULT_VOCABULARY,
    Subwords,
    resolve_vocabulary_path,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    table,
)


def reference_token_ids(
    texts: list[str | None], vocabulary: str = DEFAULT_VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(None, vocabulary))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def count_packed_sequences(lengths: list[int], capacity: int, **options) -> int:
    """Simulate a packing plan, assert no gaps or missing pieces, and return the sequence count."""
    plan = plan_packing(Counter(lengths), capacity, **options)
    placed_pieces = []
    spans_by_sequence = defaultdict(list)
    for length, start, stop, pieces_per_sequence, first_sequence, offset in plan:
        for i in range(stop - start):
            placed_pieces.append((start + i, length))
            spans_by_sequence[first_sequence + i // pieces_per_sequence].append(
                (offset + i % pieces_per_sequence * length, length)
            )
    assert sorted(placed_pieces) == list(enumerate(sorted(lengths, reverse=True)))
    for spans in spans_by_sequence.values():
        offsets, sizes = zip(*sorted(spans))
        assert list(offsets) == [0, *np.cumsum(sizes)[:-1]] and sum(sizes) <= capacity
    return len(spans_by_sequence)


@pytest.mark.parametrize("vocabulary", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\x0b\x1c\x85\xa0\u2003\u3000aZ9.éя漢😀\uffff\ue000\U00011f04",
        "'s",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    subwords = Subwords.load(spark, resolve_vocabulary_path(None, vocabulary))
    for batch in (texts, [""], ["\uffff"]):
        ids, bounds = subwords.encode(pa.array(batch), 2, "<u4")
        actual = [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])]
        assert actual == reference_token_ids(batch, vocabulary)


def test_plans_are_valid_for_random_lengths():
    rng = random.Random(0)
    for _ in range(200):
        capacity = rng.randint(1, 60)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randrange(80))]
        count_packed_sequences(
            lengths * rng.randint(1, 4), capacity, groups=rng.randint(1, 20)
        )


def test_configuration_packing_beats_best_fit_and_approaches_lower_bound():
    adversarial_lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert count_packed_sequences(adversarial_lengths, 100, small_share=1) == 1100
    assert count_packed_sequences(adversarial_lengths, 100) <= 910
    lengths = np.random.default_rng(0).integers(1, 1025, 20_000).tolist()
    assert count_packed_sequences(lengths, 1024) <= 1.01 * sum(lengths) / 1024


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    rows = edge_case_documents(3000) + [
        (n, generate_text(n, n % 50)) for n in range(100, 200)
    ]
    packed = pack_pieces(
        split_into_pieces(make_documents_df(spark, rows), 2, capacity=64), capacity=64
    )
    sequences = dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
    assert max(map(len, sequences.values())) == 4 * 64

    expected, actual = Counter(), Counter()
    for row, ids in zip(rows, reference_token_ids([row[1] for row in rows])):
        stops = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for piece, stop in enumerate(stops):
            expected[
                row[0], piece, max(0, stop - 64), *ids[max(0, stop - 64) : stop]
            ] += 1
    for row in packed.collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        actual[row.doc_id, row.piece, row.start, *ids.tolist()] += 1
    assert actual == expected


def test_invalid_utf8_becomes_replacement_character(spark):
    # Intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    ids = np.frombuffer(split_into_pieces(docs, 2).first().ids, "<u4")
    assert [ids.tolist()] == reference_token_ids(["a\ufffd"])


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(split_into_pieces(make_documents_df(spark, []), 2)).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(0,), (None,), (1025,), (5,)], "length long"))
    packed = pack_pieces(table(spark, [(5,), (5,)], "length long"))
    assert sorted(packed.select("offset", "row").collect()) == [
        (0, "clash"),
        (5, "clash"),
    ]
