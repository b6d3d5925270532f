"""Store congestion: backlog at order time, and consecutive hours with a high breach rate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from shelfclock.delivery.store_hours import aggregate_by_store_hour
from shelfclock.functions.clock import add_minutes, to_epoch_hour, from_epoch_hour
from shelfclock.functions.orders import has_store_and_order_time, summed_breach_counts
from shelfclock.operators.joins import join_summary
from shelfclock.operators.running import running_totals


def open_orders_at_placement(orders: DataFrame) -> DataFrame:
    """For each order, count the store's other open orders and its orders in the past hour.

    An order is open from placement until delivery, and recent for 60 minutes. Both counts are
    running totals over start and end events, which avoids a self-join on orders.
    """
    orders = orders.filter(has_store_and_order_time())
    placed_at = col("order_time")
    delivered_at = col("actual_delivery_time")
    open_flag = when(delivered_at > placed_at, 1).otherwise(0)

    def make_event(event_time: Column, open_delta: Column, recent_delta: int) -> Column:
        return struct(
            event_time.alias("time"),
            open_delta.alias("open"),
            lit(recent_delta).alias("recent"),
        )

    events = array(
        make_event(placed_at, open_flag, 1),
        make_event(greatest(placed_at, delivered_at), -open_flag, 0),
        make_event(add_minutes(placed_at, lit(60)), lit(0), -1),
    )
    deltas = (
        orders.select("store_id", inline(events))
        .groupBy("store_id", col("time").alias("order_time"))
        .agg(
            F.sum("open").alias("open"),
            F.sum("recent").alias("recent"),
            bool_or(col("recent") > 0).alias("is_placement"),
        )
    )
    running_counts = running_totals(
        deltas,
        ["store_id"],
        ["order_time"],
        {"open_now": col("open"), "orders_last_hour": col("recent")},
        sized_by=orders,
    ).filter("is_placement")
    return join_summary(orders, running_counts, ["store_id", "order_time"]).select(
        "order_id",
        "store_id",
        "order_time",
        (col("open_now") - open_flag).alias("open_orders"),
        "orders_last_hour",
    )


def breach_episodes(orders: DataFrame, min_hours: int = 2) -> DataFrame:
    """Find runs of consecutive clock hours in which a store's hourly breach rate exceeded 50%."""
    epoch_hour = col("hour_number")
    store_window = Window.partitionBy("store_id").orderBy(epoch_hour)
    return (
        aggregate_by_store_hour(orders.filter(has_store_and_order_time()))
        .filter(2 * col("breached_orders") > col("total_orders"))
        .withColumn("hour_number", to_epoch_hour(col("order_date"), col("order_hour")))
        # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
        .withColumn("episode", epoch_hour - row_number().over(store_window))
        .groupBy("store_id", "episode")
        .agg(
            from_epoch_hour(F.min(epoch_hour)).alias("episode_start"),
            from_epoch_hour(F.max(epoch_hour) + 1).alias("episode_end"),
            count("*").alias("bad_hours"),
            *summed_breach_counts(),
        )
        .filter(col("bad_hours") >= min_hours)
        .drop("episode")
    )
