"""Access to a folder of the service's tables, each stored as ``<table name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfclock import schema
from shelfclock.schema import Table
from shelfclock.sources.buckets import read_bucketed
from shelfclock.sources.database import Database
from shelfclock.sources.filesystem import escape_glob, exists
from shelfclock.sources.parquet import append_table, write_table

CATALOG_PREFIX = "catalog:"
BUCKETED_PREFIX = "bucketed:"


@dataclass(frozen=True)
class Dataset:
    """Reads and writes the tables in a folder using their declared schemas.

    A table may be a single Parquet file or a folder of them. For reads, ``folder`` also accepts
    ``bucketed:<folder>`` for the output of ``bucket_by_order``, ``catalog:<database>`` for a Spark
    catalog database, a JDBC URL or a ``Database``.
    """

    spark: SparkSession
    folder: str | Database

    @property
    def database(self) -> str | None:
        """The catalog database name, or None if the source is not the Spark catalog."""
        source = str(self.folder)
        return (
            source.removeprefix(CATALOG_PREFIX)
            if source.startswith(CATALOG_PREFIX)
            else None
        )

    @property
    def jdbc(self) -> Database | None:
        """The relational database, or None if this is not a JDBC source."""
        if str(self.folder).startswith("jdbc:"):
            return Database(self.spark, self.folder)
        return self.folder if isinstance(self.folder, Database) else None

    def path(self, table: Table) -> str:
        if self.database or self.jdbc:
            raise ValueError("a database can be read, but this step needs a folder")
        return f"{str(self.folder).removeprefix(BUCKETED_PREFIX)}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        if self.database:
            return self.spark.catalog.tableExists(f"{self.database}.{table.name}")
        return (
            self.jdbc.has(table) if self.jdbc else exists(self.spark, self.path(table))
        )

    def read(self, table: Table) -> DataFrame:
        if self.jdbc:
            return self.jdbc.read(table)
        if self.database:
            return self.spark.table(f"{self.database}.{table.name}").to(table.schema)
        if str(self.folder).startswith(BUCKETED_PREFIX):
            return read_bucketed(self.spark, table, self.path(table))
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def stream(self, table: Table, max_files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a stream that processes each file once, as it arrives."""
        # The file source needs a folder or a glob; this glob also matches a single-file table.
        escaped_folder = escape_glob(str(self.folder))
        return (
            self.spark.readStream.schema(table.schema)
            .option("maxFilesPerTrigger", max_files_per_batch)
            # The default would skip a file that arrives a week after it was written.
            .option("maxFileAge", "36500d")
            .parquet(f"{escaped_folder}/{{{table.name}.parquet}}")
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        write_table(rows.to(table.schema), self.path(table))

    def append(self, table: Table, rows: DataFrame) -> None:
        append_table(rows.to(table.schema), self.path(table))

    def stored_tables(self) -> dict[Table, DataFrame]:
        """Return the eight stored tables in dependency order, parent tables first."""
        return {table: self.read(table) for table in schema.STORED_TABLES}

    @property
    def customers(self) -> DataFrame:
        return self.read(schema.CUSTOMERS)

    @property
    def stores(self) -> DataFrame:
        return self.read(schema.STORES)

    @property
    def products(self) -> DataFrame:
        return self.read(schema.PRODUCTS)

    @property
    def riders(self) -> DataFrame:
        return self.read(schema.RIDERS)

    @property
    def restocks(self) -> DataFrame:
        return self.read(schema.RESTOCKS)

    @property
    def orders(self) -> DataFrame:
        return self.read(schema.ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.read(schema.ITEMS)

    @property
    def readings(self) -> DataFrame:
        return self.read(schema.READINGS)

    @property
    def updates(self) -> DataFrame:
        return self.read(schema.UPDATES)

    @property
    def csv_lines(self) -> DataFrame:
        return self.read(schema.CSV_LINES)

    @property
    def trips(self) -> DataFrame:
        return self.read(schema.TRIPS)
