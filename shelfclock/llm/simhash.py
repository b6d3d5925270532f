"""Near-duplicate detection by SimHash and covering locality-sensitive hashing (Pagh, 2016).

Distinct fingerprints are bucketed by their masked bits, once for each mask in a family. Any two
fingerprints within the Hamming radius match under at least one mask, so there are no false
negatives. Each bucket emits a spanning forest of its edges rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from shelfclock.llm.arrays import find_run_starts, slice_batches
from shelfclock.llm.components import connected_components
from shelfclock.llm.selection import DOCUMENT_KEYS, content_key, replicate_documents
from shelfclock.llm.text import text_or_empty
from shelfclock.operators.joins import broadcast_if_small, join_salted
from shelfclock.operators.skew import in_hot_group
from shelfclock.sources.parquet import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
HOT_BUCKET_THRESHOLD = 4096

_SHINGLES_PER_BATCH = 1 << 15
_SAMPLES_PER_HOT_BUCKET = 64


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``content_key``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints that differ in at most ``radius`` bits are connected, and ``component_id`` is the
    minimum id in the connected component. ``is_first`` marks the group's canonical document.
    Buckets larger than ``hot_bucket_threshold`` are split; this does not affect the result.

    Texts are fingerprinted in full. Null texts and texts without words get fingerprint 0, so they
    form one group. Duplicate rows are preserved. A row with a null id belongs to its group but is
    canonical only if the group has no non-null id. Empty input returns an empty result, and other
    columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"), content_key(), text_or_empty().cast("binary")
    )
    fingerprints = materialize(
        texts.toDF(*DOCUMENT_KEYS, "text").mapInArrow(
            partial(_fingerprint_batches, shingle_words),
            "doc_id long, content_key long, fingerprint long",
        )
    )
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, radius, hot_bucket_threshold)
    )
    is_hot_key = in_hot_group(fingerprints, ["fingerprint"])
    with_roots = join_salted(
        fingerprints,
        roots.toDF("fingerprint", "root"),
        "fingerprint",
        is_hot_key,
        "left",
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEYS)
    canonical_docs = with_roots.groupBy("root").agg(F.min(sort_key).alias("first"))
    return join_salted(
        with_roots, canonical_docs, "root", in_hot_group(with_roots, ["root"])
    ).select(
        *DOCUMENT_KEYS,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        sort_key.eqNullSafe(col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``near_duplicate_groups``."""
    groups = near_duplicate_groups(docs, shingle_words, radius)
    decisions = groups.withColumn("times", col("is_first").cast("int"))
    return replicate_documents(docs, content_key(), decisions, F.max)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of a text: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        chunk = words[start : start + _SHINGLES_PER_BATCH + width - 1]
        shingles = map(b" ".join, zip(*(chunk[offset:] for offset in range(width))))
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def build_covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Build signed masks such that any ``radius`` bits outside ``fixed`` are all unset in some mask.

    Every mask includes the ``fixed`` bits. Each free bit and each mask is assigned a non-zero
    binary vector of length ``radius + 1``. A mask includes the bits whose vectors have an odd dot
    product with its own, which is about half of them. The vectors of ``radius`` bits cannot span
    the space, so some mask is orthogonal to them all.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = {
        fixed % 2**FINGERPRINT_BITS
        | sum(
            1 << bit
            for bit in free_bits
            if (vector_by_bit[bit] & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    radius: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as all pairs within ``radius``.

    Hot buckets are detected by sampling and split with a second covering family over the bits
    their mask left free. With radius 4 this fixes at least 48 bits, so no bucket can exceed 65,536
    fingerprints regardless of the number of near-duplicates.
    """
    masks = build_covering_masks(radius)
    buckets = _assign_buckets(distinct_fingerprints, _long_array_literal(masks))
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_BUCKET / hot_bucket_threshold)
    sampled = _assign_buckets(
        distinct_fingerprints.sample(sample_fraction, seed=0),
        _long_array_literal(masks),
    )
    bucket_sizes = sampled.groupBy("mask", "bucket").count()
    hot_buckets = materialize(
        bucket_sizes.filter(col("count") > hot_bucket_threshold * sample_fraction)
    )
    if not hot_buckets.isEmpty():
        refined_families = array(
            *(
                _long_array_literal(build_covering_masks(radius, fixed=mask))
                for mask in masks
            )
        )
        refined_masks = map_from_arrays(_long_array_literal(masks), refined_families)[
            col("mask")
        ]
        buckets = _assign_buckets(
            buckets.join(broadcast_if_small(hot_buckets), ["mask", "bucket"], "left"),
            when(isnull("count"), array("mask")).otherwise(refined_masks),
        )
    sorted_buckets = buckets.repartition("mask", "bucket").sortWithinPartitions(
        "bucket", "mask"
    )
    return sorted_buckets.mapInArrow(
        partial(_build_bucket_edges, radius), "a long, b long"
    )


def _long_array_literal(values: list[int]) -> Column:
    return lit(np.array(values, np.int64))


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    masked = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return masked.select("mask", expr("fingerprint & mask AS bucket"), "fingerprint")


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        fingerprints = [
            compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _build_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit edges for a partition's sorted buckets, buffering the last bucket until it is complete."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, np.stack([column.to_numpy() for column in batch.columns])]
        )
        complete, buffered = np.hsplit(rows, [find_run_starts(*rows[:2])[-1]])
        yield _find_spanning_edges(*complete, radius)
    yield _find_spanning_edges(*buffered, radius)


def _find_spanning_edges(
    masks: np.ndarray, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Run a vectorized graph search over all buckets and connect each member to its search root.

    Each iteration expands one pending member per bucket, preferring one already visited, and marks
    the members within ``radius`` of it as visited. A bucket is done when all members are visited.
    """
    bits = fingerprints.view(np.uint64)
    root = np.full(len(fingerprints), -1)
    pending = np.arange(len(fingerprints))
    while num_pending := len(pending):
        starts = find_run_starts(masks[pending], buckets[pending])
        sizes = np.diff(starts, append=num_pending)
        visited_first_rank = np.arange(num_pending) + num_pending * (root[pending] < 0)
        positions = np.minimum.reduceat(visited_first_rank, starts) % num_pending
        expanded = pending[positions]
        root[expanded] = np.where(root[expanded] < 0, expanded, root[expanded])
        source = np.repeat(expanded, sizes)
        is_new_neighbour = (root[pending] < 0) & (
            np.bitwise_count(bits[pending] ^ bits[source]) <= radius
        )
        root[pending[is_new_neighbour]] = root[source[is_new_neighbour]]
        still_pending = np.repeat(np.minimum.reduceat(root[pending], starts) < 0, sizes)
        still_pending[positions] = False
        pending = pending[still_pending]
    non_roots = np.flatnonzero(root != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"a": fingerprints[root[non_roots]], "b": fingerprints[non_roots]}
    )
