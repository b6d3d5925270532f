"""Count unigram tokenizer tokens, using a trie to share Viterbi scores across common prefixes.

A unigram tokenizer splits a text into the pieces with the highest total score. The best
segmentation of a prefix does not depend on what follows it, so each task builds a trie of the
distinct pre-tokens in a batch and computes the forward score once per node. A pre-token's terminal
node stores its token count, and a document's count is the sum over its pre-tokens. No shuffle is
needed.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, octet_length, when
from sentencepiece import SentencePieceProcessor

from shelfclock.llm.arrays import from_binary, find_run_starts, slice_batches, to_binary
from shelfclock.llm.subwords import resolve_vocabulary_path
from shelfclock.llm.text import text_or_empty

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# Scores are quantized to multiples of this, so sums are exact and float error cannot affect ties.
SCORE_UNIT = 2.0**-20
# Byte fallback tokens score this much below the lowest-scoring piece.
BYTE_PENALTY = 10.0

_SPACE = ord(" ")
_DEAD, _ROOT = 0, 1


def read_pieces(path: str | None = None) -> dict[str, float]:
    """Read a SentencePiece model as a mapping of pieces, with plain spaces, to log probabilities.

    BPE models store integer ranks instead, which are converted to log probabilities by Zipf's law.
    """
    model = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(path, DEFAULT_VOCABULARY)
    )
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        ranks = np.arange(1, len(ids) + 1)
        scores = (-np.log(ranks * np.sum(1 / ranks))).tolist()
    return {
        model.id_to_piece(i).replace("▁", " "): score for i, score in zip(ids, scores)
    }


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_pre_tokens`` and ``n_tokens`` for each row.

    Each text is prefixed with a space and split into pre-tokens before each run of spaces.
    Out-of-vocabulary characters count as one token per byte. Ties between segmentations go to the
    one with the shortest last piece. Null and empty texts have no tokens, and texts and words are
    never truncated. Null and duplicate ids pass through, other columns are ignored, and empty
    input returns an empty result.
    """
    text = text_or_empty()
    prefixed_text = when(text == "", text).otherwise(concat(lit(" "), text))
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        _build_piece_automaton(pieces)
    )
    return docs.select(
        col("doc_id").cast("long"),
        octet_length(text).cast("long").alias("n_bytes"),
        prefixed_text.cast("binary").alias("text"),
    ).mapInArrow(
        partial(_count, broadcast_automaton),
        "doc_id long, n_bytes long, n_pre_tokens long, n_tokens long",
    )


def _build_piece_automaton(
    pieces: Mapping[str, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transitions (state, byte, next state) that match the pieces, and each state's score."""
    fallback_score = min(pieces.values(), default=0.0) - BYTE_PENALTY
    encoded_pieces = {bytes([byte]): fallback_score for byte in range(256)}
    encoded_pieces |= {
        piece.encode(): score for piece, score in pieces.items() if piece
    }
    transitions, scores = {}, {}
    for piece, score in encoded_pieces.items():
        state = _ROOT
        for byte in piece:
            state = transitions.setdefault((state, byte), _ROOT + 1 + len(transitions))
        scores[state] = round(score / SCORE_UNIT)
    return (
        np.array(
            [(*transition, state) for transition, state in transitions.items()],
            np.int32,
        ).T,
        np.array(
            [
                scores.get(state, -math.inf)
                for state in range(_ROOT + 1 + len(transitions))
            ]
        ),
    )


def _count(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (from_state, byte, to_state), scores = shared.value
    next_state = np.full((len(scores), 256), _DEAD, np.min_scalar_type(len(scores)))
    next_state[from_state, byte] = to_state
    for batch in slice_batches(batches, max_bytes=8 << 20):
        data, text_offsets = from_binary(batch["text"], np.uint8)
        is_space = data == _SPACE
        is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
        is_boundary[text_offsets] = True
        pre_token_offsets = np.flatnonzero(is_boundary)
        pre_tokens = to_binary(data, pre_token_offsets).dictionary_encode()
        counts = _compute_terminal_counts(pre_tokens.dictionary, next_state, scores)
        cumulative_counts = np.append(
            0, np.cumsum(counts[pre_tokens.indices.to_numpy()])
        )
        doc_starts = np.searchsorted(pre_token_offsets, text_offsets)
        result = batch.drop_columns("text").append_column(
            "n_pre_tokens", pa.array(np.diff(doc_starts))
        )
        yield result.append_column(
            "n_tokens", pa.array(np.diff(cumulative_counts[doc_starts]))
        )


def _compute_terminal_counts(
    pre_tokens: pa.Array, next_state: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Build a trie of the distinct ``pre_tokens`` level by level and return each one's token count.

    Sorting makes pre-tokens with a common prefix adjacent, so a level's nodes are the runs of equal
    parent and byte. Column n of a node tracks the candidate piece that started n bytes earlier: its
    automaton state, and the best score and token count up to its start.
    """
    data, offsets = from_binary(pre_tokens, np.uint8)
    lengths = np.diff(offsets)
    terminal_counts = np.zeros(len(pre_tokens), np.int64)
    active = pc.sort_indices(pre_tokens).to_numpy().astype(np.int64)
    node, depth = np.zeros(len(active), np.int64), 0
    states = np.full((1, 1), _ROOT)
    path_scores = np.zeros((1, 1))
    counts = np.zeros((1, 1), np.int32)
    while len(active):
        byte = data[offsets[active] + depth]
        starts = find_run_starts(node, byte)
        parent = node[starts]
        nodes = np.arange(len(starts))
        node = np.repeat(nodes, np.diff(starts, append=len(node)))

        states = next_state[states[parent], byte[starts, None]]
        live_columns = slice(np.flatnonzero(states.any(axis=0))[-1] + 1)
        states = states[:, live_columns]
        path_scores = path_scores[parent, live_columns]
        counts = counts[parent, live_columns]
        candidate_scores = path_scores + scores[states]
        best = nodes, candidate_scores.argmax(axis=1)
        states = np.column_stack([np.full(len(nodes), _ROOT, states.dtype), states])
        path_scores = np.column_stack([candidate_scores[best], path_scores])
        counts = np.column_stack([counts[best] + 1, counts])

        depth += 1
        is_terminal = lengths[active] == depth
        terminal_counts[active[is_terminal]] = counts[node[is_terminal], 0]
        active = active[~is_terminal]
        node = node[~is_terminal]
    return terminal_counts
