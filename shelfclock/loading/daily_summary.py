"""A breach summary table per store and date, refreshed incrementally from the order change feed."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfclock.delivery.breach_rates import daily_breach_rate
from shelfclock.functions.clock import is_in_dates, timestamp_ntz_literal
from shelfclock.functions.orders import order_date
from shelfclock.loading.order_changes import current_orders
from shelfclock.operators.joins import union_all, filter_to_key_range
from shelfclock.sources.parquet import (
    is_write_complete,
    materialize,
    read_tables,
    write_table,
)

_SCHEMA = (
    "store_id bigint, order_date date, total_orders bigint, breached_orders bigint, "
    "breach_rate_pct decimal(5,2)"
)
# Spark's partition directory name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DailySummary:
    """``daily_breach_rate`` stored as a Parquet table partitioned by date.

    A refresh recomputes entire partitions from the orders and the change feed without reading the
    summary, so it is idempotent and safe to retry after a failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def is_built(self) -> bool:
        return is_write_complete(self.spark, self.path)

    def build(self, orders: DataFrame) -> None:
        """Write the initial summary from the stored orders, before any updates are applied."""
        summary = daily_breach_rate(orders).hint("rebalance", "order_date")
        write_table(summary, self.path, partition_by=["order_date"])

    def refresh(
        self, orders: DataFrame, updates: DataFrame, since: datetime | None = None
    ) -> set[date | None]:
        """Overwrite the partitions for all current and past dates of changed orders; return the dates.

        ``updates`` is the full change feed. If ``since`` is given, only orders with an update
        received at or after that time count as changed.
        """
        new_updates = (
            updates.filter(col("received_at") >= timestamp_ntz_literal(since))
            if since
            else updates
        )
        versions = union_all(
            df.select("order_id", "order_time") for df in (orders, updates)
        )
        changed_versions = filter_to_key_range(versions, new_updates, "order_id").join(
            new_updates, "order_id", "left_semi"
        )
        affected_dates = _distinct_dates(changed_versions, order_date())
        if not affected_dates:
            return affected_dates

        recomputed = materialize(
            daily_breach_rate(
                current_orders(orders, updates).filter(_is_placed_on(affected_dates))
            )
        )
        writer = recomputed.hint("rebalance", "order_date").write.partitionBy(
            "order_date"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        # Dynamic overwrite only replaces partitions that receive rows, so clear dates with no orders left.
        for empty_date in affected_dates - _distinct_dates(
            recomputed, col("order_date")
        ):
            partition_path = f"{self.path}/order_date={empty_date or _NULL_PARTITION}"
            write_table(
                recomputed.drop("order_date").filter(lit(False)), partition_path
            )
        return affected_dates

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(_SCHEMA)
        return read_tables(self.spark, [self.path], schema).select(schema.names)


def _distinct_dates(df: DataFrame, date_col: Column) -> set[date | None]:
    return {row[0] for row in df.select(date_col).distinct().collect()}


def _is_placed_on(dates: Collection[date | None]) -> Column:
    """Match orders placed on any of ``dates``, adding a time range for Parquet predicate pushdown."""
    non_null_dates = sorted(day for day in dates if day)
    order_time = col("order_time")
    matches_null_date = order_time.isNull() & lit(None in dates)
    if not non_null_dates:
        return matches_null_date
    start_time = timestamp_ntz_literal(
        datetime.combine(non_null_dates[0], datetime.min.time())
    )
    end_time = timestamp_ntz_literal(
        datetime.combine(non_null_dates[-1], datetime.max.time())
    )
    return matches_null_date | (
        order_time.between(start_time, end_time)
        & is_in_dates(order_date(), non_null_dates)
    )
