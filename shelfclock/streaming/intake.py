"""Streaming ingestion of CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, pmod
from pyspark.sql.types import StructType

from shelfclock.loading.parsing import (
    FILE_KEYS,
    MALFORMED,
    WIDE_PARSE_SETTINGS,
    parse_file_headers,
    is_data_line,
    filter_stored_table_lines,
    split_lines,
    parse_typed_lines,
)
from shelfclock.operators.joins import union_all
from shelfclock.schema import CSV_LINES, STORED_TABLES, Table
from shelfclock.session import session_settings, run_concurrently
from shelfclock.sources.batch_tables import AppendTable, UpsertTable
from shelfclock.sources.csv_files import read_csv_lines, sort_csv_files
from shelfclock.sources.filesystem import to_absolute_path, escape_glob
from shelfclock.streaming.live import StreamingResult

FILE_PARTITIONS = 32
# Each batch of files gets its own non-overlapping range of line IDs.
_LINES_PER_BATCH = 1 << 40


class CsvIngestion(StreamingResult):
    """Stages valid lines as typed rows, quarantines the rest, and tracks line counts per file.

    A line that arrives before its file's header is buffered and counted as malformed until the
    header arrives. Duplicate key and foreign key checks are left to the loader.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        file_keys_ddl = "target_table string, file_name string"
        header_schema = f"{file_keys_ddl}, columns array<string>, places array<int>"
        quarantine_schema = StructType([*CSV_LINES.schema]).add("reason", "string")
        bucket = pmod(F.hash(*FILE_KEYS), lit(FILE_PARTITIONS))
        self._headers = UpsertTable(
            spark, f"{folder}/headers", header_schema, FILE_KEYS, bucket
        )
        self._waiting = UpsertTable(
            spark,
            f"{folder}/waiting_lines",
            CSV_LINES.schema,
            [*FILE_KEYS, "line_no"],
            bucket,
        )
        self._refused = AppendTable(spark, f"{folder}/quarantine", quarantine_schema)
        self._staging = {
            table: AppendTable(spark, f"{folder}/staging/{table.name}", table.schema)
            for table in STORED_TABLES
        }
        self._receipts = UpsertTable(
            spark,
            f"{folder}/receipts",
            f"{file_keys_ddl}, data_lines bigint, malformed_lines bigint, faulty_lines bigint, "
            "staged_rows bigint",
            FILE_KEYS,
            bucket,
        )

    def plan(self, lines: DataFrame) -> DataFrame:
        return filter_stored_table_lines(lines)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        df = self.hold(df)
        new_headers = self._headers.upsert(parse_file_headers(df), batch_id)
        files = df.select(*FILE_KEYS).distinct()
        headers = self._headers.read(near=df).join(files, list(FILE_KEYS), "left_semi")
        headers = self.hold(headers, "headers")
        data_lines = df.filter(is_data_line())
        headerless_lines = data_lines.join(headers, list(FILE_KEYS), "left_anti")
        buffered = self._waiting.read(batch_id, near=new_headers)
        released = buffered.join(new_headers, list(FILE_KEYS), "left_semi")
        buffer_changes = union_all(
            [headerless_lines, released.withColumn("released", lit(True))]
        )
        self._waiting.upsert(buffer_changes, batch_id, deleted=isnotnull("released"))

        split = split_lines(data_lines.unionByName(released), headers).filter(
            col("columns").isNotNull()
        )
        with session_settings(self.spark, WIDE_PARSE_SETTINGS):
            parsed = self.hold(
                parse_typed_lines(split, *STORED_TABLES), "typed", ["target_table"]
            )

        def stage_valid_rows(table: Table) -> None:
            is_valid = (col("target_table") == table.name) & isnull("fault")
            self._staging[table].append(parsed.filter(is_valid), batch_id)

        run_concurrently(self.spark, stage_valid_rows, STORED_TABLES)
        rejected = parsed.filter(col("fault").isNotNull()).withColumnRenamed(
            "fault", "reason"
        )
        self._refused.append(rejected, batch_id)
        self._update_receipts(df, parsed, batch_id)

    def read(self) -> DataFrame:
        """Return per-file counts of received, malformed, invalid and staged data lines."""
        return self._receipts.read()

    def staged(self, table: Table) -> DataFrame:
        """Return the typed rows staged for a table."""
        return self._staging[table].read()

    def quarantine(self) -> DataFrame:
        """Return rejected lines with their ``reason``, plus lines still awaiting a header."""
        buffered = self._waiting.read().withColumn("reason", lit(MALFORMED))
        return self._refused.read().unionByName(buffered)

    def _update_receipts(
        self, lines: DataFrame, parsed: DataFrame, batch_id: int
    ) -> None:
        line_counts = lines.groupBy(*FILE_KEYS).agg(
            count_if(is_data_line()).alias("data_lines")
        )
        validation_counts = parsed.groupBy(*FILE_KEYS).agg(
            count_if(col("fault") != MALFORMED).alias("faulty_lines"),
            count_if(col("fault").isNull()).alias("staged_rows"),
        )
        file_stats = self._receipts.plus(
            union_all([line_counts, validation_counts]), batch_id
        )
        malformed_count = col("data_lines") - col("faulty_lines") - col("staged_rows")
        self._receipts.upsert(
            file_stats.withColumn("malformed_lines", malformed_count), batch_id
        )


class CsvFileIngestion(CsvIngestion):
    """Ingests whole CSV files from a landing folder, using the loader's file naming convention."""

    def __init__(self, spark: SparkSession, folder: str, input_dir: str):
        super().__init__(spark, folder)
        self._inbox = to_absolute_path(spark, str(input_dir))

    def arrivals(self, max_files_per_batch: int = 1000) -> DataFrame:
        """Return the source stream, which emits the path of each new file once."""
        reader = self.spark.readStream.format("binaryFile").schema(
            "path string, modificationTime timestamp, length long, content binary"
        )
        reader.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files_per_batch,
            maxFileAge="36500d",
        )
        return reader.load(escape_glob(self._inbox)).select("path")

    def plan(self, file_paths: DataFrame) -> DataFrame:
        return file_paths

    def apply(self, df: DataFrame, batch_id: int) -> None:
        paths = [row.path.removeprefix(f"{self._inbox}/") for row in df.collect()]
        if files := sort_csv_files(self._inbox, paths):
            line_id = col("line_id") + batch_id * _LINES_PER_BATCH
            super().apply(
                read_csv_lines(self.spark, files).withColumn("line_id", line_id),
                batch_id,
            )
