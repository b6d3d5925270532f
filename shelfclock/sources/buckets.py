"""Parquet tables bucketed by ``order_id``, with the bucket count stored alongside the data.

Spark keeps bucketing metadata in its catalog, which is lost when the session ends unless there
is a metastore. A marker file in the table folder lets later sessions register the buckets again.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from shelfclock.schema import Table
from shelfclock.sources.filesystem import to_absolute_path, list_names, touch

BUCKET_KEY = "order_id"
_BUCKET_MARKER_DIR = "_buckets"


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write a bucketed, sorted table, overwriting any existing table at ``path``."""
    spark = df.sparkSession
    path = to_absolute_path(df.sparkSession, path)
    df = df.withColumn("bucket", pmod(F.hash(BUCKET_KEY), lit(num_buckets)))
    writer = (
        df.hint("rebalance", "bucket")
        .drop("bucket")
        .write.bucketBy(num_buckets, BUCKET_KEY)
    )
    writer.sortBy(BUCKET_KEY).saveAsTable(
        _catalog_table_name(path, num_buckets), "parquet", "overwrite", path=path
    )
    touch(spark, f"{path}/{_BUCKET_MARKER_DIR}/{num_buckets}")


def register_table(spark: SparkSession, name: str, table: Table, path: str) -> None:
    """Register the files at ``path`` as an external table, including any bucketing metadata."""
    bucket_clause = ""
    if num_buckets := _read_bucket_count(spark, path):
        bucket_clause = f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {num_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.schema.toDDL()}) "
        f"USING parquet {bucket_clause} LOCATION :path",
        {"name": name, "path": to_absolute_path(spark, path)},
    )


def read_bucketed(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a table, exposing any bucketing to the query planner."""
    if not (num_buckets := _read_bucket_count(spark, path)):
        return spark.read.schema(table.schema).parquet(path)
    name = _catalog_table_name(to_absolute_path(spark, path), num_buckets)
    register_table(spark, name, table, path)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _read_bucket_count(spark: SparkSession, path: str) -> int:
    return max(map(int, list_names(spark, f"{path}/{_BUCKET_MARKER_DIR}")), default=0)


def _catalog_table_name(path: str, num_buckets: int) -> str:
    return f"shelfclock_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}_{num_buckets}"
