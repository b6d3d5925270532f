"""Read and write relational database tables over JDBC.

Timestamps are transferred as strings in both directions. JDBC timestamps would be converted through
the JVM time zone, which cannot represent times in a daylight saving gap. Derby still applies that
conversion to batched inserts; ``export_to_database`` detects this.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, when
from pyspark.sql.types import StringType

from shelfclock.schema import DOMAINS, TIME, Table
from shelfclock.session import is_local
from shelfclock.sources.parquet import create_scratch_folder

BATCH_ROWS = 5000
CONNECTIONS = 8
MAX_ATTEMPTS = 10
# VARCHAR length used when a column's declared maximum length is not enforced.
WIDE_TEXT = 32_000

# Sizes in bytes. By default Derby starts a new log file after every megabyte.
_DERBY_BULK_SETTINGS = {
    "derby.storage.pageSize": 1 << 15,
    "derby.storage.logBufferSize": 1 << 20,
    "derby.storage.logSwitchInterval": 1 << 24,
    "derby.storage.checkpointInterval": 1 << 27,
}
# Derby measures strings in UTF-16 code units, so an emoji counts as two. This UDF, from Spark's
# classpath, replaces each character with a letter so a CHECK constraint can count characters.
_DERBY_REPLACE = """CREATE FUNCTION {name} (body VARCHAR(32000), old_text CHAR(1), new_text CHAR(1))
    RETURNS VARCHAR(32000) LANGUAGE JAVA PARAMETER STYLE JAVA NO SQL DETERMINISTIC
    EXTERNAL NAME 'org.apache.commons.lang3.RegExUtils.replacePattern'"""


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``. ``options`` are Spark JDBC options, such as credentials."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS
    batch_rows: int = BATCH_ROWS

    @classmethod
    def or_embedded(
        cls,
        spark: SparkSession,
        url: str | None,
        options: Mapping[str, str] | None = None,
        connections: int = CONNECTIONS,
    ) -> "Database":
        """Return the database at ``url``, or a new embedded one if no URL is given.

        The ``numPartitions`` option overrides ``connections``.
        """
        connections = int((options or {}).get("numPartitions", connections))
        return cls(spark, url or cls.embedded(spark).url, options or {}, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-process Derby database for trial runs in local mode."""
        if not is_local(spark):
            raise ValueError(
                "executors cannot reach an embedded database; give a JDBC url"
            )
        folder = urlparse(create_scratch_folder(spark)).path
        settings = {
            **_DERBY_BULK_SETTINGS,
            "derby.stream.error.file": f"{folder}/derby.log",
        }
        for name, value in settings.items():
            spark._jvm.System.setProperty(name, str(value))
        return cls(spark, f"jdbc:derby:{folder}/database;create=true")

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def has(self, table: Table) -> bool:
        """Return whether the table exists. Raises if the database is unreachable."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            tables = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            return tables.next()

    def create(
        self, table: Table, checks: bool = True, references: bool = False
    ) -> None:
        """Create a table with its column types and primary key, if it does not exist.

        ``checks`` adds constraints on string lengths, ranges and allowed values. ``references``
        adds foreign key constraints, which require the parent tables to exist.
        """
        if self.has(table):
            return
        replace_udf = f"replace_in_{table.name}"
        definitions = [
            self._declaration(name, checks, replace_udf) for name in table.columns
        ]
        definitions[0] += " NOT NULL PRIMARY KEY"
        for parent in table.parents if references else ():
            key = self._quote(parent.key)
            definitions.append(f"FOREIGN KEY ({key}) REFERENCES {parent.name} ({key})")
        table_ddl = f"CREATE TABLE {table.name} ({', '.join(definitions)})"
        udf_ddl = (
            [_DERBY_REPLACE.format(name=replace_udf)]
            if replace_udf in table_ddl
            else []
        )
        self.execute(*udf_ddl, table_ddl)

    def execute(self, *statements: str) -> None:
        """Execute statements that return no rows in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def append(self, table: Table, rows: DataFrame) -> None:
        """Batch-insert the rows whose primary key is not already in the table.

        Each task is one transaction, so an interrupted export is safe to rerun. If an executor is
        lost just after committing, the retried task fails with a primary key violation; a failed
        attempt is therefore retried as long as it inserted some rows.
        """
        row_count = self._count(table)
        for attempt in range(1, MAX_ATTEMPTS + 1):
            new_df = (
                rows.join(self.read(table), table.key, "left_anti")
                if row_count
                else rows
            )
            try:
                for subset_df in self._bindable(new_df.to(table.schema)):
                    self._writer(subset_df, table).save(mode="append")
                return
            except Py4JJavaError:
                previous_count, row_count = row_count, self._count(table)
                if row_count == previous_count or attempt == MAX_ATTEMPTS:
                    raise

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, in parallel, partitioned by key range."""
        min_key, max_key = self._key_range(table)
        columns = ", ".join(
            f"{self._selection(n)} AS {self._quote(n)}" for n in table.columns
        )
        reader = self._reader().options(
            dbtable=f"(SELECT {columns} FROM {table.name}) selected",
            partitionColumn=table.key,
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=max(
                1, min(self.connections, (max_key - min_key) // self.batch_rows)
            ),
            fetchsize=self.batch_rows,
        )
        return reader.load().select(
            *(col(n).cast(DOMAINS[n].type) for n in table.columns)
        )

    def _declaration(self, name: str, checks: bool, replace_udf: str) -> str:
        column, domain = self._quote(name), DOMAINS[name]
        sql_type = "TIMESTAMP" if domain == TIME else domain.type.simpleString().upper()
        rules = []
        if length := domain.max_length:
            sql_type = f"VARCHAR({length if checks else WIDE_TEXT})"
        if length and checks and self.is_derby:
            sql_type = f"VARCHAR({2 * length})"
            rules.append(f"LENGTH({replace_udf}({column}, '.', 'x')) <= {length}")
        if domain.bounds:
            rules.append(f"{column} BETWEEN {domain.bounds[0]} AND {domain.bounds[1]}")
        if domain.allowed:
            # Use LIKE because equality ignores trailing spaces in some databases.
            rules.append(
                " OR ".join(f"{column} LIKE '{value}'" for value in domain.allowed)
            )
        return " ".join(
            [column, sql_type, *(f"CHECK ({rule})" for rule in rules if checks)]
        )

    def _selection(self, name: str) -> str:
        column = self._quote(name)
        if DOMAINS[name] != TIME:
            return column
        cast_expr = f"CAST({column} AS CHAR(29))"
        if not self.is_derby:
            return cast_expr
        # Derby stores timestamp fields unchanged, but formats them using the JVM time zone.
        hour_minute = (
            f"RTRIM(CHAR(HOUR({column}))) || ':' || RTRIM(CHAR(MINUTE({column})))"
        )
        return f"SUBSTR({cast_expr}, 1, 11) || {hour_minute} || SUBSTR({cast_expr}, 17)"

    def _bindable(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows with timestamps cast to strings, split by null pattern for Derby."""
        timestamp_cols = [
            field.name for field in rows.schema if field.dataType == TIME.type
        ]
        rows = rows.withColumns(
            {name: col(name).cast("string") for name in timestamp_cols}
        )
        string_cols = [
            field.name for field in rows.schema if field.dataType == StringType()
        ]
        if not (self.is_derby and string_cols):
            yield rows
            return
        # Spark binds null strings as CLOBs, which Derby rejects; omitted columns default to null.
        null_pattern = concat_ws(
            ",", *(when(isnull(name), name) for name in string_cols)
        )
        for (null_cols,) in rows.select(null_pattern).distinct().collect():
            yield rows.filter(null_pattern == null_cols).drop(*null_cols.split(","))

    def _count(self, table: Table) -> int:
        return (
            self._reader()
            .load(query=f"SELECT COUNT(*) AS total FROM {table.name}")
            .first()[0]
        )

    def _key_range(self, table: Table) -> tuple[int, int]:
        key = self._quote(table.key)
        query = f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table.name}"
        min_key, max_key = self._reader().load(query=query).first()
        return min_key or 0, max_key or 0

    def _settings(self) -> dict[str, str]:
        # PostgreSQL only accepts a string for a timestamp column if the parameter is untyped.
        defaults = (
            {"stringtype": "unspecified"}
            if self.url.startswith("jdbc:postgresql:")
            else {}
        )
        return {**defaults, **self.options, "url": self.url}

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._settings())

    def _writer(self, rows: DataFrame, table: Table) -> DataFrameWriter:
        writer = rows.write.format("jdbc").options(**self._settings())
        return writer.options(
            dbtable=table.name,
            batchsize=self.batch_rows,
            numPartitions=self.connections,
        )

    def _quote(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)
