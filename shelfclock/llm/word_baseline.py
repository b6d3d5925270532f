"""A unigram word model with add-one smoothing, used as a baseline for language models.

Word counts cover all training documents. A bounded number of the most frequent words are broadcast
for a map-side lookup, so only the remaining words go through a join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from shelfclock.functions.numeric import sum_or_zero
from shelfclock.llm.arrays import slice_batches
from shelfclock.llm.selection import DOCUMENT_KEYS, content_key
from shelfclock.llm.text import text_or_empty
from shelfclock.sources.parquet import materialize

MAX_COMMON_WORDS = 1 << 18
MAX_COMMON_WORD_BYTES = 64

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_MAX_BATCH_TEXT_BYTES = 8 << 20


def compute_baseline_scores(
    docs: DataFrame, held_out: Column, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score every text in full, using word counts from the rows where ``held_out`` is not true.

    Tokens are the ASCII-lowercased words followed by one end-of-text token. Each output row has
    ``doc_id``, ``content_key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (total training tokens) and ``base_score`` (log10 probability).
    ``max_common_words`` does not affect the result.

    A null or empty text has only the end-of-text token. Rows with the same id (including null) and
    text all count in training but are deduplicated in the output. Without training documents every
    score is 0, and empty input returns an empty result. Other columns are ignored unless
    ``held_out`` references them.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        content_key(),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty(),
    )
    train_texts = texts.filter(~col("held_out")).select("text")
    batch_counts = train_texts.mapInArrow(_count_words, "word string, seen long")
    word_counts = materialize(
        batch_counts.groupBy("word").agg(F.sum("seen").alias("seen"))
    )
    total_tokens, vocab_size = word_counts.agg(
        sum_or_zero(col("seen")), count("*")
    ).first()
    common_counts = (
        _select_most_frequent(word_counts, max_common_words).toArrow().combine_chunks()
    )

    partial_scores = materialize(
        texts.mapInArrow(
            partial(
                _look_up_common_words,
                docs.sparkSession.sparkContext.broadcast(common_counts),
            ),
            "doc_id long, content_key long, held_out boolean, "
            "n_tokens long, n_known long, log_counts double, rare array<string>",
        ).withColumn("row", monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.select("row", explode("rare").alias("word"))
        .join(word_counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("seen") + 1)).alias("log_rare")
        )
    )
    log_counts = col("log_counts") + zeroifnull("log_rare")
    log_total = float(np.log10(total_tokens + vocab_size + 1))
    return (
        partial_scores.join(rare_scores, "row", "left")
        .select(
            *DOCUMENT_KEYS,
            "held_out",
            "n_tokens",
            (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
        )
        .dropDuplicates(DOCUMENT_KEYS)
    )


def _select_most_frequent(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Select the most frequent short words, using the lowest cutoff that keeps at most ``max_words``."""
    word_counts = word_counts.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    # Logarithmic bins about 10% wide keep the histogram to a few hundred rows for any counts.
    count_bin = floor(log(1.1, "seen"))
    min_bin, num_words = None, 0
    for bin_index, words_in_bin in sorted(
        word_counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        num_words += words_in_bin
        if num_words > max_words:
            break
        min_bin = bin_index
    return word_counts.filter(count_bin >= lit(min_bin))


def _tokenize_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words followed by the end-of-text token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # A trailing space yields the empty end-of-text token. An empty text already yields it.
    terminated = pc.if_else(
        pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")
    )
    return pc.ascii_split_whitespace(terminated)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=_MAX_BATCH_TEXT_BYTES):
        words = _tokenize_words(batch["text"]).flatten().dictionary_encode()
        yield pa.record_batch(
            {"word": words.dictionary, "seen": np.bincount(words.indices)}
        )


def _look_up_common_words(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the smoothed log counts of each text's common words and list the remaining words."""
    vocabulary = common.value["word"]
    log_counts = np.log10(np.append(common.value["seen"].to_numpy(), 0) + 1)
    for batch in slice_batches(batches, max_bytes=_MAX_BATCH_TEXT_BYTES):
        word_lists = _tokenize_words(batch["text"])
        words = word_lists.flatten()
        text_offsets = word_lists.offsets.to_numpy()
        vocab_indices = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
        rare_positions = np.flatnonzero(vocab_indices < 0)
        rare_offsets = np.searchsorted(rare_positions, text_offsets).astype(np.int32)
        n_tokens = np.diff(text_offsets).astype(np.int64)
        n_rare = np.diff(rare_offsets)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*DOCUMENT_KEYS, "held_out")},
                "n_tokens": n_tokens,
                "n_known": n_tokens - n_rare,
                "log_counts": np.add.reduceat(
                    log_counts[vocab_indices], text_offsets[:-1]
                ),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, words.take(rare_positions)
                ),
            }
        )
