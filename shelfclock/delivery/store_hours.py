"""Order aggregates per store and clock hour.

All orders in a store-hour share the same load, traffic and weather, so most delivery analyses run
at this grain. Each store has at most 24 rows per day, regardless of order volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, when

from shelfclock.functions.orders import (
    LOAD_BOUNDS,
    breach_counts,
    has_store_and_order_time,
    load_bucket,
    order_date,
)
from shelfclock.operators.joins import join_summary

STORE_HOUR_KEYS = ("store_id", "order_date", "order_hour")


def with_order_hour(orders: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``order_hour``, derived from ``order_time``."""
    return orders.withColumns(
        {"order_date": order_date(), "order_hour": hour("order_time")}
    )


def aggregate_by_store_hour(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute breach counts, load and any extra aggregates per store, date and hour.

    Orders with a null store or order time form separate groups, whose load
    (``concurrent_orders``) is null.
    """
    has_valid_keys = col("store_id").isNotNull() & col("order_date").isNotNull()
    return (
        with_order_hour(orders)
        .groupBy(*STORE_HOUR_KEYS)
        .agg(*breach_counts(), *extra_aggs)
        .withColumn("concurrent_orders", when(has_valid_keys, col("total_orders")))
    )


def join_store_hours(orders: DataFrame, hourly_stats: DataFrame) -> DataFrame:
    """Join orders to ``hourly_stats`` on store, date and hour."""
    return join_summary(with_order_hour(orders), hourly_stats, STORE_HOUR_KEYS)


def with_concurrent_orders(orders: DataFrame) -> DataFrame:
    """Add ``concurrent_orders``: the store's order count for that clock hour, this one included."""
    return join_store_hours(
        orders,
        aggregate_by_store_hour(orders).select(*STORE_HOUR_KEYS, "concurrent_orders"),
    )


def store_hour_load(
    orders: DataFrame, bounds: tuple[int, int] = LOAD_BOUNDS
) -> DataFrame:
    """Return the order count, load bucket and breach count for each store-hour with orders."""
    return aggregate_by_store_hour(orders.filter(has_store_and_order_time())).select(
        *STORE_HOUR_KEYS,
        "concurrent_orders",
        load_bucket(col("total_orders"), bounds).alias("load_bucket"),
        "breached_orders",
    )
