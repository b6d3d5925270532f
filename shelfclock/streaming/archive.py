"""Deduplicated archive of the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from shelfclock.functions.clock import is_in_dates, seconds_between
from shelfclock.schema import UPDATES
from shelfclock.sources.filesystem import exists
from shelfclock.sources.parquet import append_table, read_tables
from shelfclock.streaming.live import StreamingResult

_SCHEMA = (
    StructType([*UPDATES.schema])
    .add("lag_seconds", "long")
    .add("received_date", "date")
)


class UpdateArchive(StreamingResult):
    """Archives distinct messages with their ``lag_seconds`` as Parquet, by ``received_date``.

    Messages are deduplicated against the archive itself, so executors hold no unbounded state and
    replaying a batch is idempotent. Duplicates share the same ``received_at``, so only the date
    partitions present in the batch are scanned.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._path = f"{folder}/messages"

    def plan(self, updates: DataFrame) -> DataFrame:
        lag = seconds_between(col("changed_at"), col("received_at"))
        return updates.withColumns(
            {
                "lag_seconds": lag.cast("long"),
                "received_date": col("received_at").cast("date"),
            }
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        batch_dates = df.agg(collect_set("received_date")).first()[0]
        existing_messages = self.read().filter(
            is_in_dates(col("received_date"), batch_dates)
        )
        new_messages = df.distinct().join(existing_messages, "update_id", "left_anti")
        append_table(new_messages, self._path, partition_by=["received_date"])

    def read(self) -> DataFrame:
        paths = [self._path] if exists(self.spark, self._path) else []
        return read_tables(self.spark, paths, _SCHEMA)
