"""Parquet I/O for output tables and for scratch tables in the cluster's shared folder."""

import secrets
from collections.abc import Sequence
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfclock.session import is_local
from shelfclock.sources.filesystem import exists, make_scratch_folder, remove_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, partitionBy=list(partition_by) or None)
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(df.columns) if partition_by else written_df


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to the table at ``path``.

    Each append stages its files under its own attempt ID. With the default ID, it would also
    commit any files that a crashed writer had left in the staging folder.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.parquet(path, mode="append", partitionBy=list(partition_by) or None)


def read_tables(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if ``paths`` is empty."""
    df = spark.read.schema(schema).parquet(*paths)
    # limit(0) tells the optimizer the relation is empty, so it also prunes a join's other side.
    return df if paths else df.limit(0)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_table`` completed successfully at ``path``."""
    return exists(spark, f"{path}/_SUCCESS")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; the folder that Spark keeps for it then serves.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{Path(SparkFiles.getRootDirectory()).as_posix()}"


def resolve_output_folder(spark: SparkSession, destination: str | None) -> str:
    """Return ``destination`` if given, otherwise a new folder from ``create_scratch_folder``."""
    return str(destination or create_scratch_folder(spark))


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    return make_scratch_folder(spark, f"{get_shared_folder(spark)}/shelfclock")


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a scratch table that survives executor loss.

    Unlike a checkpoint, the table supports column pruning downstream and gives the optimizer
    accurate size statistics.
    """
    folder = create_scratch_folder(df.sparkSession)
    materialized_df = write_table(df, f"{folder}/rows", partition_by)
    _SCRATCH_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by ``materialize``.

    Call this only once nothing reads them. Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _SCRATCH_FOLDERS.pop(df, None):
            remove_folder(df.sparkSession, folder)
