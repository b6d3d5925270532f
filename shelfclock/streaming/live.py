"""Base class for streaming results: a checkpointed stream applied one micro-batch at a time."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfclock.session import session_settings
from shelfclock.sources.parquet import read_tables, write_table

# State is unbounded without a watermark, so keep it in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingResult(ABC):
    """Tables maintained from one or more streams, stored with their checkpoint in ``folder``.

    After a restart, Spark replays the last micro-batch with the same batch ID. ``apply`` stays
    exactly-once by reading its tables as of before the batch and writing under the batch ID.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that feeds ``apply``; defaults to the only input stream."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``), or as availableNow."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_settings(self.spark, STATE_SETTINGS):
            return (
                self.plan(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .foreachBatch(self.apply)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def hold(
        self, df: DataFrame, name: str = "rows", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize ``df`` for reuse within a micro-batch, overwriting the previous batch's data.

        It is read back in the main session, as the stream's session has adaptive execution off.
        """
        path = f"{self.folder}/current_batch/{name}"
        write_table(df, path, partition_by)
        return read_tables(self.spark, [path], df.schema)
