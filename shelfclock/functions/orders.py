"""Expressions for SLA breaches, delivery time and store load. They read order columns by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shelfclock.functions.clock import seconds_to_minutes, seconds_between
from shelfclock.functions.labels import bucketize
from shelfclock.functions.numeric import SHARE_TYPE, percent

# Inclusive upper bounds of the low and medium load buckets, in orders per store per clock hour.
LOAD_BOUNDS = (5, 12)


def order_date() -> Column:
    """Return the date on which the order was placed."""
    return col("order_time").cast("date")


def has_store_and_order_time() -> Column:
    """Return whether ``store_id`` and ``order_time`` are both non-null."""
    return col("store_id").isNotNull() & col("order_time").isNotNull()


def is_breached() -> Column:
    """Return whether delivery was strictly after the promised time; false if either is null."""
    is_late = col("actual_delivery_time") > col("promised_delivery_time")
    return coalesce(is_late, lit(False))


def has_valid_duration() -> Column:
    """Return whether the delivery duration is known and non-negative."""
    return col("actual_delivery_time") >= col("order_time")


def delivery_seconds() -> Column:
    """Return the exact seconds from placement to delivery, or null if the duration is invalid."""
    return when(
        has_valid_duration(),
        seconds_between(col("order_time"), col("actual_delivery_time")),
    )


def delivery_minutes() -> Column:
    """Return the minutes from placement to delivery, or null if the duration is invalid."""
    return seconds_to_minutes(delivery_seconds())


def load_bucket(
    orders_in_hour: Column, bounds: tuple[int, int] = LOAD_BOUNDS
) -> Column:
    """Bucket a store's hourly load, by default ``Low (1-5)``, ``Medium (6-12)``, ``High (13+)``."""
    low, medium = bounds
    labels = (f"Low (1-{low})", f"Medium ({low + 1}-{medium})", f"High ({medium + 1}+)")
    return bucketize(orders_in_hour, bounds, labels)


def breach_counts() -> list[Column]:
    """Return aggregate expressions for ``total_orders`` and ``breached_orders``."""
    return [
        count("*").alias("total_orders"),
        count_if(is_breached()).alias("breached_orders"),
    ]


def summed_breach_counts() -> list[Column]:
    """Return aggregate expressions that roll up ``breach_counts`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("total_orders", "breached_orders")]


def timing_totals() -> list[Column]:
    """Return aggregate expressions for the count and exact sum of valid delivery durations."""
    return [
        count_if(has_valid_duration()).alias("timed_orders"),
        F.sum(delivery_seconds()).alias("timed_seconds"),
    ]


def summed_timing_totals() -> list[Column]:
    """Return aggregate expressions that roll up ``timing_totals`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("timed_orders", "timed_seconds")]


def breach_rate_pct(
    breached_col: str = "breached_orders", total_col: str = "total_orders"
) -> Column:
    """Return the percentage of breached orders to two decimals, or null if there are no orders."""
    return percent(col(breached_col), col(total_col)).cast(SHARE_TYPE)
