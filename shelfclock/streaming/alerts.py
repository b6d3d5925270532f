"""Streaming alerts from the order feed: high store load and overdue deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, window

from shelfclock.functions.clock import timestamp_ntz_literal
from shelfclock.functions.orders import LOAD_BOUNDS, has_store_and_order_time
from shelfclock.loading.order_changes import VERSION_COLUMNS
from shelfclock.operators.joins import union_all, filter_to_key_range
from shelfclock.sources.batch_tables import (
    AppendTable,
    UpsertTable,
    partition_by_date,
    partition_by_id_range,
)
from shelfclock.streaming.live import StreamingResult


class LoadAlerts(StreamingResult):
    """Alerts for one-hour windows, sliding every 15 minutes, in which a store's load was high.

    An order counts once for each distinct store and order time it has had in the feed. An alert
    is raised when the count reaches ``min_orders``, and later orders keep updating its count.

    Placements are deduplicated against a table. A streaming ``dropDuplicates`` would keep them all
    in state and cause skew by sending every copy of a heavily duplicated message to one task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_orders: int = LOAD_BOUNDS[1] + 1
    ):
        super().__init__(spark, folder)
        self._min_orders = min_orders
        placement_schema = "order_id bigint, store_id bigint, order_time timestamp_ntz"
        self._placements = AppendTable(
            spark,
            f"{folder}/placements",
            placement_schema,
            partition_by_date("order_time"),
        )
        self._windows, self._alerts = (
            UpsertTable(
                spark,
                f"{folder}/{name}",
                "store_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
                "placements bigint",
                ["window_start", "window_end", "store_id"],
                partition_by_date("window_start"),
            )
            for name in ("windows", "alerts")
        )

    def plan(self, updates: DataFrame) -> DataFrame:
        return updates.filter(has_store_and_order_time()).select(
            self._placements.schema.names
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        df = self.hold(df)
        existing = filter_to_key_range(
            self._placements.read(batch_id, near=df), df, "order_id"
        )
        new = self._placements.append(
            df.join(existing, df.columns, "left_anti").distinct(), batch_id
        )
        deltas = (
            new.groupBy("store_id", window("order_time", "60 minutes", "15 minutes"))
            .agg(count("*").alias("placements"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("window")
        )
        windows = self._windows.upsert(self._windows.plus(deltas, batch_id), batch_id)
        self._alerts.upsert(
            windows.filter(col("placements") >= self._min_orders), batch_id
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class OverdueAlerts(StreamingResult):
    """Alerts for orders with no delivery confirmation received by their first promised time.

    The current time is the feed's latest ``received_at`` rather than the system clock, so a replay
    produces the same alerts. A late-arriving message can retract an alert.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Unconfirmed orders are inserted immediately and marked ``due`` once their deadline passes.
        self._alerts = UpsertTable(
            spark,
            f"{folder}/alerts",
            "order_id bigint, store_id bigint, deadline timestamp_ntz, "
            "confirmed_at timestamp_ntz, due boolean",
            ["order_id"],
            partition_by_id_range("order_id"),
        )

    def plan(self, updates: DataFrame) -> DataFrame:
        deadline = col("promised_delivery_time")
        promise = when(
            deadline.isNotNull(), struct(*VERSION_COLUMNS, "store_id", deadline)
        )
        confirmed_at = when(col("actual_delivery_time").isNotNull(), col("received_at"))
        # The rollup's grand total row (null order_id) holds the feed's latest received_at.
        return updates.rollup("order_id").agg(
            F.min(promise)["store_id"].alias("store_id"),
            F.min(promise)["promised_delivery_time"].alias("deadline"),
            F.min(confirmed_at).alias("confirmed_at"),
            F.max("received_at").alias("clock"),
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        df = self.hold(df)
        max_received_at = timestamp_ntz_literal(df.agg(F.max("clock")).first()[0])
        is_past_deadline = col("deadline") < max_received_at
        changed_orders = df.dropna(subset=["order_id", "deadline"])
        newly_overdue = (
            self._alerts.read(before=batch_id)
            .filter(~col("due") & is_past_deadline)
            .join(changed_orders, "order_id", "left_anti")
        )
        is_confirmed_on_time = (col("confirmed_at") <= col("deadline")).eqNullSafe(True)
        upserts = union_all([changed_orders, newly_overdue]).withColumn(
            "due", is_past_deadline
        )
        self._alerts.upsert(upserts, batch_id, deleted=is_confirmed_on_time)

    def read(self) -> DataFrame:
        return self._alerts.read().filter("due").drop("due")
