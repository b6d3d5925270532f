"""Join and union helpers that handle hot keys and scale with table size."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfclock.operators.skew import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary, using null-safe equality on the join keys.

    Combined with a ``groupBy``, this replaces a window aggregate, which would process an entire
    hot group in one task. Adaptive query execution (AQE) can split a skewed key only when both
    sides are shuffled specifically for the join. A plain equi-join would prevent that by reusing
    the summary's partitioning; the null-safe comparison forces a separate shuffle.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_salted(
    rows: DataFrame,
    summary: DataFrame,
    key: str,
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Run ``join_summary``, salting hot keys with a row hash to distribute them across all tasks.

    ``is_hot`` is the result of ``in_hot_group`` for ``rows``. Only the summary rows of hot keys
    are replicated, once per task.
    """
    if is_hot is None:
        return join_summary(rows, summary, [key], how)
    num_salts = (
        when(is_hot, get_shuffle_partitions(rows.sparkSession))
        .otherwise(1)
        .cast("long")
    )
    salted = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), num_salts))
    # Hot keys are identified by their hash, which depends on the data type, so align the types.
    summary = summary.withColumn(key, col(key).cast(rows.schema[key].dataType))
    replicated = summary.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_summary(salted, replicated, [key, "_salt"], how).drop("_salt")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is at most ``max_bytes``.

    Useful for a small filtered subset of a large table, whose size Spark would otherwise learn
    only after shuffling the other side of the join.
    """
    return broadcast(df) if measure(df)[1] <= max_bytes else df


def measure(df: DataFrame) -> tuple[int, int]:
    """Return the row count and approximate size in bytes of ``df``."""
    row_count, size_bytes = df.agg(
        count("*"), F.sum(octet_length(to_json(struct("*"))))
    ).first()
    return row_count, size_bytes or 0


def filter_to_key_range(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the min/max range of ``key`` in ``batch``, to prune it before a join.

    IDs and timestamps increase over time, so for a recent batch Parquet statistics allow most
    older files to be skipped.
    """
    min_key, max_key = batch.agg(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).first()
    key_type = batch.schema[key].dataType
    return df.filter(
        col(key).between(lit(min_key).cast(key_type), lit(max_key).cast(key_type))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
