"""Mix data sources to target weights by sampling fixed-length blocks of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output
shard samples its slot count per source from a multinomial distribution. A source's nth slot gets
the nth block of a pseudorandom permutation, so no block repeats until all have been used. Slots
are then joined to documents on the block index. Sampling does not shuffle any document text.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfclock.functions.numeric import truncating_divide
from shelfclock.llm.arrays import expand_counts, splitmix64
from shelfclock.llm.selection import DOCUMENT_KEYS, content_key, replicate_documents
from shelfclock.llm.text import let, text_or_empty, split_words
from shelfclock.operators.joins import join_summary
from shelfclock.operators.running import running_totals_by_block
from shelfclock.sources.parquet import materialize

# A mapping from source to weight, or a function that returns weights for the sorted sources.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Iterable[float]]

MAX_SOURCES = 200_000

_SHARDS_PER_RUN = 16
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class DocumentMix:
    """A sampled mix of documents.

    ``layout`` has one record per input ``row``, with its ``doc_id``, ``source``, ``size`` in words,
    ``source_size`` and the source's ``target``. ``spans`` defines the mix: each record places
    ``words`` words of an input row, starting at ``first_word``, at ``offset`` within a ``shard``
    and ``slot``.
    """

    docs: DataFrame
    layout: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return the layout with each document's sampled word count ``taken``, including repeats."""
        totals = self.spans.groupBy("row").agg(F.sum("words").alias("taken"))
        return self.layout.join(totals, "row", "left").fillna(0, ["taken"])

    def blocks(self) -> DataFrame:
        """Return the mix as ``text``, one row of space-joined words per ``shard`` and ``slot``."""
        span = struct("shard", "slot", "offset", "first_word", "words")
        row_spans = self.spans.groupBy("row").agg(collect_list(span).alias("spans"))
        texts = self.docs.select(
            "doc_id", content_key("source"), text_or_empty()
        ).distinct()

        def add_text(words: Column, span: Column) -> Column:
            span_words = F.slice(
                words, (span.first_word + 1).cast("int"), span.words.cast("int")
            )
            return span.withField("text", array_join(span_words, " "))

        parts = let(
            split_words(col("text")),
            lambda words: transform("spans", partial(add_text, words)),
        )
        sorted_parts = sort_array(collect_list(struct("offset", "text")))
        return (
            join_summary(self.layout.join(row_spans, "row"), texts, DOCUMENT_KEYS)
            .select(inline(parts))
            .groupBy("shard", "slot")
            .agg(array_join(sorted_parts["text"], " ").alias("text"))
        )

    def whole_documents(self) -> DataFrame:
        """Return the mix as whole input rows, each repeated as often as its middle word was sampled."""
        midpoint = truncating_divide(col("size"), 2) - col("first_word")
        midpoint_spans = self.spans.filter((midpoint >= 0) & (midpoint < col("words")))
        sample_counts = midpoint_spans.groupBy("row").agg(count("*").alias("times"))
        decisions = self.layout.join(sample_counts, "row", "left").fillna(0, ["times"])
        return replicate_documents(self.docs, content_key("source"), decisions, F.sum)


def round_robin_weights(*weights: float) -> Weights:
    """Assign the given weights round-robin to the sources in sorted order."""
    return lambda sources: cycle(weights)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_passes: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> DocumentMix:
    """Sample ``budget`` times the corpus word count, allocated across sources by weight.

    No document is used more than ``max_passes`` times; a source's shortfall is redistributed to
    the others. Each source meets its target to the nearest word, so the last block of each pass
    and the last block sampled may be short. The sample does not depend on partitioning.

    Sources sort by code point, and null is treated as a source that sorts last. Sources missing
    from a mapping have weight 0. More than ``MAX_SOURCES`` sources raise ``ValueError``. Null and
    empty texts have size 0 and are never sampled; long texts span multiple blocks. Each row is a
    separate document, even with a null or duplicate id. Empty input produces an empty mix, and
    other columns do not affect the sample.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            content_key("source"),
            col("source").cast("string"),
            F.size(split_words(text_or_empty())).cast("long").alias("size"),
        )
    )
    sources = _compute_source_targets(doc_sizes, weights, budget, max_passes)
    sources_df = broadcast(spark.createDataFrame(sources))
    sampler = _ShardSampler(
        sources["source_size"].to_numpy(),
        np.rint(sources["target"].to_numpy()).astype(np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    slots = spark.range(0, sampler.shards, _SHARDS_PER_RUN).mapInArrow(
        sampler.slots, "shard long, slot long, source_no long, block long, length long"
    )
    sort_keys = [xxhash64(lit(seed), *DOCUMENT_KEYS), *DOCUMENT_KEYS, "row"]
    non_empty = join_summary(doc_sizes, sources_df, ["source"]).filter(col("size") > 0)
    non_empty = non_empty.select("row", *DOCUMENT_KEYS, "source_no", "size")
    doc_ends = running_totals_by_block(
        non_empty, ["source_no"], sort_keys, {"end": col("size")}
    )
    return DocumentMix(
        docs,
        join_summary(doc_sizes, sources_df, ["source"]),
        _split_into_block_spans(doc_ends, slots, block_words),
    )


def allocate_capped_targets(
    weights: np.ndarray, limits: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until all targets are within limits."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        over_limit = targets > limits
        if not over_limit.any():
            break
        targets[over_limit] = limits[over_limit]
        is_active &= ~over_limit
    return targets


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` defined by ``key``.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = (np.frexp(size)[1].astype(np.int64) + 1) // 2
    result = index.copy()
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        left, right = np.divmod(result[pending], 1 << bits)
        for round_no in range(_FEISTEL_ROUNDS):
            round_hash = splitmix64(right ^ splitmix64(key[pending] ^ round_no))
            left, right = right, left ^ round_hash % (1 << bits)
        result[pending] = left << bits | right
        pending = pending[result[pending] >= size[pending]]
    return result


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_passes: int
) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy()
    raw_weights = (
        weights(names)
        if callable(weights)
        else (weights.get(name, 0) for name in names)
    )
    source_weights = np.fromiter(raw_weights, float, len(names))
    if not np.isfinite(source_weights).all() or (source_weights < 0).any():
        raise ValueError("weights must be finite and not negative")
    targets = allocate_capped_targets(
        source_weights, max_passes * sizes, budget * sizes.sum()
    )
    indexed_sources = sources.append_column(
        "source_no", pa.array(np.arange(len(names)))
    )
    return indexed_sources.append_column("target", pa.array(targets))


def _split_into_block_spans(
    doc_ends: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Split documents at their source's block boundaries and join the spans to the slots.

    Without the merge hint, the planner would underestimate the size of ``slots`` from the small
    range it is generated from.
    """
    end = col("end")
    start = col("end") - col("size")
    blocks = sequence(
        truncating_divide(start, block_words), truncating_divide(end - 1, block_words)
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return (
        doc_ends.withColumn("block", explode(blocks))
        .join(slots.hint("merge"), ["source_no", "block"])
        .select(
            "shard",
            "slot",
            (span_start - block_start).alias("offset"),
            "row",
            "doc_id",
            "size",
            (span_start - start).alias("first_word"),
            (least(end, block_start + col("length")) - span_start).alias("words"),
        )
        .filter(col("words") > 0)
    )


class _ShardSampler:
    """Assigns source blocks to shard slots, given per-source ``sizes`` and ``quotas`` in words."""

    def __init__(
        self,
        sizes: np.ndarray,
        quotas: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self.sizes = sizes
        self.quotas = quotas
        self.block_words = block_words
        self.seed = seed
        self.blocks = -(-sizes // block_words)
        passes, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        self.draws = passes * self.blocks - (-remainder // block_words)
        self.shards = math.ceil(self.draws.sum() / shard_blocks)

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sample the slots for runs of consecutive shards.

        Each run gets a fixed share of every source, so runs can be sampled independently.
        """
        for start in (shard for batch in batches for shard in batch["id"].to_pylist()):
            stop = min(start + _SHARDS_PER_RUN, self.shards)
            drawn, target = (
                self.draws * shard // self.shards for shard in (start, stop)
            )
            for shard in range(start, stop):
                rng = np.random.default_rng([self.seed, shard])
                counts = _sample_capped_multinomial(
                    rng, (target - drawn).sum() // (stop - shard), target - drawn
                )
                source, draw_offset = expand_counts(counts)
                block, length = self._blocks(source, drawn[source] + draw_offset)
                slot_keys = np.full(len(source), shard), rng.permutation(len(source))
                yield pa.record_batch(
                    [*slot_keys, source, block, length],
                    names=["shard", "slot", "source_no", "block", "length"],
                )
                drawn = drawn + counts

    def _blocks(
        self, source: np.ndarray, draw_index: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and word count for each given draw from a source."""
        size = self.sizes[source]
        passes, index = np.divmod(draw_index, self.blocks[source])
        key = splitmix64(splitmix64(splitmix64(source) ^ passes) ^ self.seed)
        full_blocks = size // self.block_words
        block, is_full = index.copy(), index < full_blocks
        block[is_full] = permute(index[is_full], full_blocks[is_full], key[is_full])
        pass_quota = np.minimum(size, self.quotas[source] - passes * size)
        return block, np.minimum(
            pass_quota - index * self.block_words, self.block_words
        )


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, limits: np.ndarray
) -> np.ndarray:
    """Sample per-source counts in proportion to ``limits``, resampling any excess over a limit."""
    counts = np.zeros_like(limits)
    while unfilled := num_slots - counts.sum():
        available = limits - counts
        counts += np.minimum(
            rng.multinomial(unfilled, available / available.sum()), available
        )
    return counts
