import math
import random

import pytest

from shelfclock.llm.token_counts import (
    BYTE_PENALTY,
    SCORE_UNIT,
    count_tokens,
    read_pieces,
)
from tests.llm.corpus import make_documents_df, edge_case_documents
from tests.support.compare import assert_rows


def reference_counts(rows: list[tuple], pieces: dict[str, float]) -> list[tuple]:
    """Count tokens in each text's Viterbi segmentation, without pre-tokenization or a trie."""
    scores = {bytes([byte]): min(pieces.values()) - BYTE_PENALTY for byte in range(256)}
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    max_piece_len = max(map(len, scores))
    token_counts = []
    for doc_id, text, *_ in rows:
        data, best = f" {text}".encode() if text else b"", [(0, 0)]
        for stop in range(1, len(data) + 1):
            candidates = [
                (best[start][0] + round(scores[data[start:stop]] / SCORE_UNIT), start)
                for start in range(max(0, stop - max_piece_len), stop)
                if data[start:stop] in scores
            ]
            score, start = max(candidates)
            best.append((score, best[start][1] + 1))
        token_counts.append((doc_id, best[-1][1]))
    return token_counts


def test_counts_match_reference_on_edge_cases(spark):
    rows = edge_case_documents(5000)
    pieces = read_pieces()
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    counts_df = count_tokens(make_documents_df(spark, rows), pieces)
    assert_rows(counts_df.select("doc_id", "n_tokens"), reference_counts(rows, pieces))


def test_counts_match_reference_with_shared_prefixes_and_tied_scores(spark):
    rng = random.Random(0)
    pieces = {
        " ": -1,
        "a": -1,
        "b": -2,
        "ab": -3,
        "ba": -1,
        " a": -2,
        "abab": -4,
        "bbé": -9,
    }
    rows = [(n, "".join(rng.choices("aabbé ", k=n % 30))) for n in range(300)]
    counts_df = count_tokens(make_documents_df(spark, rows), pieces)
    assert_rows(counts_df.select("doc_id", "n_tokens"), reference_counts(rows, pieces))


def test_handles_null_text_empty_vocabulary_and_empty_input(spark):
    assert count_tokens(make_documents_df(spark, [(1, None)]), {}).collect() == [
        (1, 0, 0, 0)
    ]
    assert count_tokens(make_documents_df(spark, [(1, "é  b")]), {}).collect() == [
        (1, 5, 2, 6)
    ]
    assert count_tokens(make_documents_df(spark, []), {}).isEmpty()
