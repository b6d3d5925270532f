"""Streaming breach rates by store and by traffic level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfclock.delivery.breach_rates import pooled_breach_rate, with_breach_rate
from shelfclock.delivery.conditions import (
    ZONE_HOUR_KEYS,
    key_by_zone_hour,
    aggregate_by_zone_hour,
)
from shelfclock.functions.orders import is_breached
from shelfclock.loading.order_changes import VERSION_COLUMNS, get_superseding_updates
from shelfclock.operators.joins import union_all
from shelfclock.operators.ranking import worst_first
from shelfclock.sources.batch_tables import (
    AppendTable,
    UpsertTable,
    partition_by_date,
    partition_by_id_range,
)
from shelfclock.streaming.live import StreamingResult

_COUNT_COLUMNS = ("total_orders", "open_orders", "breached_orders")


class StoreBreachRates(StreamingResult):
    """Total, open and breached order counts per store, based on each order's latest state.

    An update retracts the counts of the order's previous state and adds those of the new state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("store_id", *_COUNT_COLUMNS)
        )
        self._orders = UpsertTable(
            spark,
            f"{folder}/orders",
            f"order_id bigint, changed_at timestamp_ntz, update_id bigint, {counts_ddl}",
            ["order_id"],
            partition_by_id_range("order_id"),
        )
        self._stores = UpsertTable(
            spark,
            f"{folder}/stores",
            f"{counts_ddl}, breach_rate_pct decimal(5,2)",
            ["store_id"],
        )

    def plan(self, updates: DataFrame) -> DataFrame:
        flags = lit(True), col("actual_delivery_time").isNull(), is_breached()
        return updates.select(
            "order_id",
            *VERSION_COLUMNS,
            "store_id",
            *(
                flag.cast("long").alias(name)
                for flag, name in zip(flags, _COUNT_COLUMNS)
            ),
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        changes = self.hold(
            get_superseding_updates(df, self._orders.read(batch_id, near=df))
        )
        self._orders.upsert(changes, batch_id)

        retractions = changes.filter(col("old").isNotNull()).select(
            "old.store_id",
            *((-col(f"old.{name}")).alias(name) for name in _COUNT_COLUMNS),
        )
        deltas = changes.select("store_id", *_COUNT_COLUMNS).unionByName(retractions)
        totals = self._stores.plus(deltas, batch_id)
        self._stores.upsert(
            with_breach_rate(totals), batch_id, deleted=col("total_orders") == 0
        )

    def read(self) -> DataFrame:
        return worst_first(self._stores.read(), "breach_rate_pct", ["store_id"])


class TrafficBreachRates(StreamingResult):
    """Daily breach rates per traffic level, computed from the orders and readings streams.

    A stream-stream join would have to keep every order in state indefinitely to handle late
    readings. Instead, each batch is pre-aggregated by zone and hour, and the affected dates are
    recomputed from the stored counts.
    """

    def __init__(self, spark: SparkSession, folder: str, stores: DataFrame):
        super().__init__(spark, folder)
        self._stores = stores
        counts_ddl = "total_orders bigint, breached_orders bigint"
        self._hours = AppendTable(
            spark,
            f"{folder}/hours",
            "zone string, order_date date, order_hour int, traffic_level string, "
            f"{counts_ddl}, readings bigint",
            partition_by_date("order_date"),
        )
        self._rates = UpsertTable(
            spark,
            f"{folder}/rates",
            f"order_date date, traffic_level string, {counts_ddl}, breach_rate_pct decimal(5,2)",
            ["order_date", "traffic_level"],
        )

    def plan(self, orders: DataFrame, readings: DataFrame) -> DataFrame:
        timestamp_cols = "order_time", "promised_delivery_time", "actual_delivery_time"
        traffic_levels = key_by_zone_hour(readings).select(
            *ZONE_HOUR_KEYS, "traffic_level"
        )
        return union_all([orders.select("store_id", *timestamp_cols), traffic_levels])

    def apply(self, df: DataFrame, batch_id: int) -> None:
        # In the unioned batch, only readings have a zone and only orders have a store_id.
        grouped_readings = df.dropna(subset="zone").groupBy(
            *ZONE_HOUR_KEYS, "traffic_level"
        )
        counts = [
            aggregate_by_zone_hour(df.drop(*ZONE_HOUR_KEYS), self._stores),
            grouped_readings.agg(count("*").alias("readings")),
        ]
        counts = self.hold(union_all(counts))
        self._hours.append(counts, batch_id)
        hourly_counts = self._hours.read(near=counts)
        orders = hourly_counts.filter(col("total_orders") > 0).drop(
            "traffic_level", "readings"
        )
        readings = (
            hourly_counts.filter(col("readings") > 0)
            .groupBy(*ZONE_HOUR_KEYS, "traffic_level")
            .agg(F.sum("readings").alias("readings"))
        )
        joined = orders.join(readings, list(ZONE_HOUR_KEYS)).withColumns(
            {
                name: col(name) * col("readings")
                for name in ("total_orders", "breached_orders")
            }
        )
        self._rates.upsert(
            pooled_breach_rate(joined, "order_date", "traffic_level"), batch_id
        )

    def read(self) -> DataFrame:
        return self._rates.read()
