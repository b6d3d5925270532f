"""Sessionize each rider's orders into working shifts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    month,
    window,
    year,
)

from shelfclock.functions.clock import timestamp_ntz_literal
from shelfclock.functions.orders import breach_counts, summed_breach_counts
from shelfclock.operators.joins import union_all
from shelfclock.operators.running import cumulative_window
from shelfclock.sources.batch_tables import UpsertTable
from shelfclock.streaming.live import StreamingResult

MAX_PAUSE_MINUTES = 120
_SHIFT_KEY = ("rider_id", "shift_start")


class RiderShifts(StreamingResult):
    """Rider shifts, defined as sessions of orders with gaps of at most 120 minutes.

    Spark's session windows cannot update a table without a watermark. Instead, each micro-batch is
    merged with only the stored shifts it could affect, so a late order may merge two shifts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._shifts = UpsertTable(
            spark,
            f"{folder}/shifts",
            "rider_id bigint, shift_start timestamp_ntz, shift_end timestamp_ntz, "
            "total_orders bigint, breached_orders bigint",
            ["shift_start", "rider_id"],
            part=year("shift_start") * 100 + month("shift_start"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        max_gap = lit(timedelta(minutes=MAX_PAUSE_MINUTES))
        orders = batch_df.dropna(subset=["rider_id", "order_time"])
        # Orders in a tumbling window no longer than the maximum gap belong to the same shift, so
        # pre-aggregating reduces even the busiest rider to 12 rows per day.
        partial_shifts = self.hold(
            orders.groupBy(
                "rider_id", window("order_time", f"{MAX_PAUSE_MINUTES} minutes")
            )
            .agg(
                F.min("order_time").alias("shift_start"),
                F.max("order_time").alias("shift_end"),
                *breach_counts(),
            )
            .drop("window")
        )
        min_start, max_end = map(
            timestamp_ntz_literal,
            partial_shifts.agg(F.min("shift_start"), F.max("shift_end")).first(),
        )
        candidate_shifts = (
            self._shifts.read(before=batch_id)
            .filter(
                (col("shift_end") >= min_start - max_gap)
                & (col("shift_start") <= max_end + max_gap)
            )
            .join(partial_shifts, "rider_id", "left_semi")
            .withColumn("stored", lit(True))
        )
        merged = _merge(union_all([partial_shifts, candidate_shifts]))
        changes = merged.filter(col("leads") | col("stored"))
        self._shifts.upsert(changes, batch_id, deleted=~col("leads"))

    def read(self) -> DataFrame:
        return self._shifts.read()


def _merge(partial_shifts: DataFrame) -> DataFrame:
    """Set each row's end time and counts to its merged shift's; ``leads`` flags the first row."""
    max_gap = lit(timedelta(minutes=MAX_PAUSE_MINUTES))
    rider_window = Window.partitionBy("rider_id").orderBy("shift_start")
    prev_max_end = F.max("shift_end").over(
        rider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    shift_window = Window.partitionBy("rider_id", "shift_no")
    return (
        partial_shifts.groupBy(*_SHIFT_KEY)
        .agg(
            F.max("shift_end").alias("shift_end"),
            bool_or("stored").alias("stored"),
            *summed_breach_counts(),
        )
        .withColumn(
            "leads", coalesce(col("shift_start") > prev_max_end + max_gap, lit(True))
        )
        .withColumn(
            "shift_no",
            count_if("leads").over(cumulative_window(["rider_id"], "shift_start")),
        )
        .withColumns(
            {
                "shift_end": F.max("shift_end").over(shift_window),
                "total_orders": F.sum("total_orders").over(shift_window),
                "breached_orders": F.sum("breached_orders").over(shift_window),
            }
        )
    )
