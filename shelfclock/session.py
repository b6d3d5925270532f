"""Spark session setup and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join when one side's partitions are small enough, to avoid sorting.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every expression takes longer than building most plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates more classes than the default codegen cache size of 100, and
    # artifact isolation turns every class lookup during compilation into a remote call.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SETTINGS`` and any overrides from ``settings``.

    If ``master`` is omitted, the master set by spark-submit is used.
    """
    builder = SparkSession.builder.appName("shelfclock")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item concurrently, so small jobs don't leave the cluster idle.

    Each action inherits the caller's job group and tags. The first failure is raised after all
    actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python tasks of ``createDataFrame``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_literals = [struct(*map(lit, row)).cast(schema.simpleString()) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(inline(array(row_literals)))
