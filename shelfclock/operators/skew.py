"""Data skew helpers: hot key detection, task sizing and repartitioning."""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, rand, xxhash64

from shelfclock.session import session_settings
from shelfclock.sources.filesystem import escape_glob
from shelfclock.sources.parquet import materialize, read_tables

# Up to this many rows, processing a group in one task is faster than redistributing it.
MIN_HOT_ROWS = 10_000
# Estimates the size of a group at the hot threshold to within about 10%.
_SAMPLED_ROWS_PER_SHARE = 100
# Sorting and grouping this many narrow rows uses about 150 MB per task.
ROWS_PER_TASK = 500_000
# A task that only writes shuffle output fits this many times more rows in the same memory.
_PARTITION_FACTOR = 4
# Adaptive query execution (AQE) coalesces aggregate partitions but never splits them, so start
# with many small ones.
_FINE_PARTITIONS = 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing, at least one per core."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def estimate_task_count(stored: DataFrame) -> int:
    """Return a task count that uses all cores and averages at most ``ROWS_PER_TASK`` rows each."""
    num_cores = stored.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(stored.count() / ROWS_PER_TASK))


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which larger inputs produce more tasks rather than larger tasks.

    Spark sizes tasks by compressed bytes, but narrow rows use many times that much memory when
    sorted or hashed. Broadcast joins, bucketing and skew join handling are unaffected.
    """
    num_partitions = max(_FINE_PARTITIONS, get_shuffle_partitions(spark))
    settings = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return session_settings(spark, settings)


@contextmanager
def limit_task_size_for(stored: DataFrame) -> Iterator[None]:
    """Apply ``limit_task_size``, sized for actions that process only the rows of ``stored``."""
    spark = stored.sparkSession
    num_partitions = max(estimate_task_count(stored), get_shuffle_partitions(spark))
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    with limit_task_size(spark), session_settings(spark, settings):
        yield


def materialize_in_small_tasks(df: DataFrame) -> DataFrame:
    """Materialize ``df`` under ``limit_task_size``, and keep downstream read tasks small too.

    Downstream actions use the caller's settings, which pack many files into one task whose shuffle
    then holds all their rows. Spark does split each scan across all cores, so a large table is
    returned as a union of several scans.
    """
    spark = df.sparkSession
    with limit_task_size(spark):
        stored = materialize(df)
    files = sorted(escape_glob(unquote(uri)) for uri in stored.inputFiles())
    rows_per_scan = (
        _PARTITION_FACTOR * ROWS_PER_TASK * spark.sparkContext.defaultParallelism
    )
    num_scans = min(len(files), math.ceil(stored.count() / rows_per_scan))
    if num_scans <= 1:
        return stored
    scans = (
        read_tables(spark, files[offset::num_scans], stored.schema)
        for offset in range(num_scans)
    )
    return reduce(lambda acc, scan: acc.union(scan), scans)


def repartition_for_parallelism(
    df: DataFrame, *keys: Column | str, min_tasks: int = 1
) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all tasks.

    AQE sizes tasks by input bytes and would otherwise coalesce it into a few partitions.
    """
    return df.repartition(
        max(min_tasks, get_shuffle_partitions(df.sparkSession)), *keys
    )


def repartition_by_size(stored: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into ``estimate_task_count`` partitions before windowing on them."""
    return stored.repartition(estimate_task_count(stored), *keys)


def repartition_if_small(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan only if it has so few partitions that most cores would be idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_for_parallelism(df, *keys)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )


class Sample(NamedTuple):
    """A random sample (``drawn``) of about ``fraction`` of a table with ``table_rows`` rows."""

    drawn: DataFrame
    fraction: float
    table_rows: int


def materialize_with_sample(df: DataFrame) -> tuple[DataFrame, Sample]:
    """Materialize ``df`` and return it with a sample that lets ``in_hot_group`` skip a full scan.

    Rows are counted during the write, and the sampled rows are written to separate files.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SHARE / MIN_HOT_ROWS)
    observation = Observation()
    flagged = df.withColumn("_drawn", rand(seed=0) < fraction)
    # Allow more concurrent writers than the two output partitions, so tasks skip the pre-write sort.
    with session_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        stored = materialize(
            flagged.observe(observation, count("*").alias("rows")), ["_drawn"]
        )
    sample_df = stored.filter("_drawn").drop("_drawn")
    return stored.drop("_drawn"), Sample(sample_df, fraction, observation.get["rows"])


def in_hot_group(df: DataFrame | Sample, keys: Sequence[str]) -> Column | None:
    """Return a predicate for rows in hot groups, or None if there are no hot groups.

    A group is hot if it exceeds both the average partition size and ``MIN_HOT_ROWS``, so the number
    of hot groups is roughly bounded by the task count. Group sizes are estimated, so use the result
    only to choose between equivalent plans.
    """
    sample_df, input_fraction, row_count = (
        df if isinstance(df, Sample) else Sample(df, 1.0, df.count())
    )
    threshold = max(
        MIN_HOT_ROWS, row_count / get_shuffle_partitions(sample_df.sparkSession)
    )
    if row_count <= threshold:
        return None
    fraction = min(input_fraction, _SAMPLED_ROWS_PER_SHARE / threshold)
    key_hash = xxhash64(*keys)
    group_sizes = (
        sample_df.select(*keys)
        .sample(fraction / input_fraction, seed=0)
        .groupBy(key_hash)
        .count()
    )
    hot_hashes = [
        row[0]
        for row in group_sizes.filter(col("count") > threshold * fraction).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
