"""Expose the stored tables to Spark SQL as temporary views and catalog tables."""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfclock.schema import ITEMS, ORDERS, STORED_TABLES, Table
from shelfclock.session import run_concurrently
from shelfclock.sources.buckets import register_table, write_bucketed
from shelfclock.sources.dataset import BUCKETED_PREFIX, CATALOG_PREFIX, Dataset
from shelfclock.sources.parquet import read_tables, create_scratch_folder


def create_views(dataset: Dataset, aliases: Mapping[str, Table] | None = None) -> None:
    """Register each stored table as a temporary view with the same name.

    ``aliases`` adds extra view names, such as ``{"orders": ORDERS}``, for SQL that was
    written against another database.
    """
    tables_by_name = {table.name: table for table in STORED_TABLES}
    for name, table in {**tables_by_name, **(aliases or {})}.items():
        dataset.read(table).createOrReplaceTempView(name)


def run_sql(
    dataset: Dataset, statement: str, aliases: Mapping[str, Table] | None = None
) -> DataFrame:
    """Run a SQL statement against the views registered by ``create_views``."""
    create_views(dataset, aliases)
    return dataset.spark.sql(statement)


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in the shared scratch folder and return its name."""
    name = f"shelfclock_{uuid.uuid4().hex}"
    statement = "CREATE DATABASE IDENTIFIER(:name) LOCATION :folder"
    spark.sql(statement, {"name": name, "folder": create_scratch_folder(spark)})
    return name


def create_tables(
    dataset: Dataset, database: str, tables: Iterable[Table] = STORED_TABLES
) -> Dataset:
    """Register external tables in the Spark catalog, backed by a dataset's folder.

    Tables missing from the folder are created empty; existing catalog tables are left unchanged.
    Returns the database as a dataset.
    """
    spark = dataset.spark
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for table in tables:
        if not dataset.has(table):
            dataset.replace(table, read_tables(spark, [], table.schema))
        register_table(spark, f"{database}.{table.name}", table, dataset.path(table))
    return Dataset(spark, CATALOG_PREFIX + database)


def bucket_by_order(source: Dataset, folder: str, num_buckets: int) -> Dataset:
    """Copy the stored tables to a folder, bucketing orders and order items by ``order_id``.

    Joining order items to orders to look up the store is the largest shuffle in every stock
    report. Reading from ``bucketed:<folder>`` avoids that shuffle, in this session or a later
    one, as long as no single order is large enough to fill a whole bucket.
    """
    target = Dataset(source.spark, BUCKETED_PREFIX + folder)

    def copy_table(table: Table) -> None:
        if table in (ORDERS, ITEMS):
            write_bucketed(source.read(table), target.path(table), num_buckets)
        else:
            target.replace(table, source.read(table))

    run_concurrently(source.spark, copy_table, STORED_TABLES)
    return target
