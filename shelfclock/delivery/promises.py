"""Delivery time percentiles and the promised delivery windows derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, percentile_approx, when

from shelfclock.delivery.conditions import store_hour_conditions
from shelfclock.delivery.store_hours import STORE_HOUR_KEYS, join_store_hours
from shelfclock.functions.clock import seconds_to_minutes
from shelfclock.functions.numeric import truncating_divide
from shelfclock.functions.orders import (
    delivery_minutes,
    delivery_seconds,
    is_breached,
    has_store_and_order_time,
    has_valid_duration,
)
from shelfclock.operators.joins import join_summary
from shelfclock.operators.running import running_totals, cumulative_window
from shelfclock.operators.subtotals import subtotals
from shelfclock.sources.parquet import materialize

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}

_GROUP_KEYS = ("store_id", "traffic_level")


def approx_delivery_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery minutes per store and overall using mergeable sketches."""
    durations = orders.filter(has_valid_duration()).select(
        "store_id", delivery_minutes().alias("minutes")
    )
    percentiles = percentile_approx(
        "minutes", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return subtotals(
        durations,
        {"store": ["store_id"], "total": []},
        count("minutes").alias("timed_orders"),
        *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        total_if_empty=True,
    )


def dynamic_promise_windows(
    orders: DataFrame, stores: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute the promise, in whole minutes, that 90% of orders meet per store and traffic level.

    ``breaches_now`` counts orders that missed their actual promise, and ``breaches_after`` those
    that would miss the new one. The median and p90 are exact nearest-rank values: a histogram
    locates the one-minute bucket containing each, and only those two buckets are sorted.
    """
    valid_orders = orders.filter(has_store_and_order_time() & has_valid_duration())
    traffic_levels = store_hour_conditions(valid_orders, stores, readings).select(
        *STORE_HOUR_KEYS, "traffic_level"
    )
    durations = materialize(
        join_store_hours(valid_orders, traffic_levels).select(
            *_GROUP_KEYS,
            ceil(delivery_minutes()).alias("minute"),
            delivery_seconds().alias("seconds"),
            is_breached().alias("breached"),
        )
    )
    minute_buckets = materialize(_percentile_minute_buckets(durations))
    duration_counts = (
        join_summary(durations, minute_buckets, [*_GROUP_KEYS, "minute"])
        .groupBy(*minute_buckets.columns, "seconds")
        .count()
    )
    ranked = running_totals(
        duration_counts, [*_GROUP_KEYS, "minute"], ["seconds"], {"rank": col("count")}
    )
    ranked = ranked.withColumn("rank", col("rank") + col("faster"))

    def value_at_percentile(percentile: int, col_name: str) -> Column:
        return F.min(when(col("rank") >= _percentile_rank(percentile), col(col_name)))

    return ranked.groupBy(*_GROUP_KEYS, "timed_orders").agg(
        seconds_to_minutes(value_at_percentile(50, "seconds")).alias("median_minutes"),
        seconds_to_minutes(value_at_percentile(90, "seconds")).alias("p90_minutes"),
        value_at_percentile(90, "minute").alias("promise_minutes"),
        F.max("breaches_now").alias("breaches_now"),
        (col("timed_orders") - value_at_percentile(90, "no_slower")).alias(
            "breaches_after"
        ),
    )


def _percentile_rank(percentile: int) -> Column:
    """Return the nearest rank for a percentile: ``ceil(timed_orders * percentile / 100)``."""
    return truncating_divide(col("timed_orders") * percentile + 99, 100)


def _percentile_minute_buckets(durations: DataFrame) -> DataFrame:
    """Return the minute buckets containing each group's median and p90, with the group's counts."""
    group_window = Window.partitionBy(*_GROUP_KEYS)
    histogram = (
        durations.groupBy(*_GROUP_KEYS, "minute")
        .agg(count("*").alias("orders"), count_if("breached").alias("breaches"))
        .withColumns(
            {
                "no_slower": F.sum("orders").over(
                    cumulative_window(_GROUP_KEYS, "minute")
                ),
                "timed_orders": F.sum("orders").over(group_window),
                "breaches_now": F.sum("breaches").over(group_window),
            }
        )
        .withColumn("faster", col("no_slower") - col("orders"))
    )
    contains_median, contains_p90 = (
        _percentile_rank(percentile).between(col("faster") + 1, col("no_slower"))
        for percentile in (50, 90)
    )
    return histogram.filter(contains_median | contains_p90).drop("orders", "breaches")
