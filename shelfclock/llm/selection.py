"""Apply keep, drop and repeat decisions, computed on narrow tables, to the full documents.

Ids may be null or duplicated, so documents are identified by ``doc_id`` and ``content_key``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from shelfclock.operators.joins import broadcast_if_small, join_summary
from shelfclock.operators.skew import repartition_for_parallelism
from shelfclock.sources.parquet import materialize

DOCUMENT_KEYS = ["doc_id", "content_key"]

_COPIES_PER_LOT = 4096


def content_key(*columns: str) -> Column:
    """Hash the text and any additional ``columns`` to distinguish rows that share an id."""
    return xxhash64("text", *columns).alias("content_key")


def replicate_documents(
    docs: DataFrame,
    key: Column,
    decisions: DataFrame,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Return each document zero or more times according to ``decisions``, with all its columns.

    ``decisions`` has one row per row of ``docs``: its ``doc_id``, its ``key`` as ``content_key``,
    and the repeat count ``times``. ``agg_func`` aggregates ``times`` across duplicate rows. The
    join omits decisions that keep a unique row exactly once, so texts are not shuffled as long as
    the remaining decisions are small enough to broadcast.
    """
    row_count = col("rows")
    repeat_count = col("times")
    changes = materialize(
        decisions.groupBy(DOCUMENT_KEYS)
        .agg(count("*").alias("rows"), agg_func("times").alias("times"))
        .filter((row_count != 1) | (repeat_count != 1))
    )
    keyed_docs = docs.select("doc_id", key, struct("*").alias("document"))
    joined = join_summary(
        keyed_docs, broadcast_if_small(changes), DOCUMENT_KEYS, "left"
    )
    selected = joined.fillna(1, ["rows", "times"]).filter(repeat_count > 0)
    if not changes.filter(row_count > 1).isEmpty():
        duplicates = _split_repeat_counts(
            selected.filter(row_count > 1).dropDuplicates(DOCUMENT_KEYS)
        )
        selected = selected.filter(row_count == 1).union(duplicates)
    return selected.select("document", explode(sequence(lit(1), repeat_count))).select(
        "document.*"
    )


def _split_repeat_counts(df: DataFrame) -> DataFrame:
    """Split each row's ``times`` into chunks so no single task generates all copies of a hot row."""
    repeat_count = col("times")
    chunk_size = lit(_COPIES_PER_LOT)
    chunks = df.withColumn(
        "made", explode(sequence(lit(0), repeat_count - 1, chunk_size))
    )
    repartitioned = repartition_for_parallelism(chunks, *DOCUMENT_KEYS, "made")
    return repartitioned.withColumn(
        "times", least(repeat_count - col("made"), chunk_size)
    ).drop("made")
