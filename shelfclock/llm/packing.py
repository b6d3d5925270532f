"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Spark tokenizes the documents, builds a histogram of piece lengths and ranks the pieces. A single
packing plan for the whole corpus is computed from the histogram, then joined to the pieces to
assign each one a sequence and offset.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from shelfclock.functions.numeric import truncating_divide
from shelfclock.llm.arrays import expand_counts, slice_batches, to_binary
from shelfclock.llm.packing_plan import (
    DEFAULT_SIZE_GROUPS,
    SMALL_PIECE_FRACTION,
    Placement,
    plan_packing,
)
from shelfclock.llm.subwords import Subwords
from shelfclock.llm.text import valid_utf8_text
from shelfclock.operators.running import assign_ids
from shelfclock.sources.parquet import materialize

DEFAULT_SEQUENCE_LENGTH = 1024
TOKEN_ID_DTYPE = "<u4"


def split_into_pieces(
    docs: DataFrame,
    end_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Each output row has the ``doc_id``, the 0-based ``piece`` index, its ``start`` and ``length``
    within the document, and its token ``ids`` as little-endian 32-bit integers. Only a document's
    first piece may be short. A null or empty text yields one piece containing only ``end_id``.
    Each input row is a separate document, even with a null or duplicate id. Other columns are
    ignored.
    """
    subwords = Subwords.load(docs.sparkSession, vocabulary)
    return docs.select(col("doc_id").cast("long"), valid_utf8_text()).mapInArrow(
        partial(_tokenize_and_split, subwords, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    groups: int = DEFAULT_SIZE_GROUPS,
    small_share: float = SMALL_PIECE_FRACTION,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    See ``plan_packing`` for ``groups`` and ``small_share``. A ``length`` that is null or outside 1
    to ``capacity`` raises ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are
    overwritten. Other columns are carried through, so drop any that are not needed; they also
    break ties between pieces of equal length, which makes the result deterministic. Duplicate rows
    are placed separately, and empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(pieces.select("length", struct("*").alias("piece")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = np.array(
        plan_packing(histogram, capacity, groups, small_share), np.int64
    )
    columns = placements.reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    ranked = assign_ids(materialized, "number", [desc("length"), "piece"])
    rank = col("number") - 1
    local_rank = rank - col("first_rank")
    return (
        ranked.join(broadcast(plan), "length")
        .filter((local_rank >= 0) & (rank < col("stop_rank")))
        .select(
            "piece.*",
            (col("first_sequence") + truncating_divide(local_rank, col("each"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + local_rank % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per ``sequence_id``.

    ``offsets`` holds each piece's start position, for building an attention mask, and ``doc_ids``
    holds the document each piece came from.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
    )


def _tokenize_and_split(
    subwords: Subwords, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ids, doc_offsets = subwords.encode(batch["text"], end_id, TOKEN_ID_DTYPE)
        extra_pieces, first_piece_end = np.divmod(np.diff(doc_offsets) - 1, capacity)
        doc_index, piece_index = expand_counts(extra_pieces + 1)
        stop = first_piece_end[doc_index] + 1 + piece_index * capacity
        start = np.maximum(stop - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": to_binary(ids, np.append(0, doc_offsets[doc_index] + stop)),
            }
        )
