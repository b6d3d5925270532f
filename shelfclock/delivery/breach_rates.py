"""SLA breach rates (the share of orders delivered late) by store, traffic, load and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, try_divide, unix_date, when

from shelfclock.delivery.conditions import (
    ZONE_HOUR_KEYS,
    key_by_zone_hour,
    is_raining,
    store_hour_conditions,
    aggregate_by_zone_hour,
)
from shelfclock.delivery.store_hours import aggregate_by_store_hour
from shelfclock.functions.clock import day_part, is_weekend
from shelfclock.functions.orders import (
    LOAD_BOUNDS,
    breach_counts,
    breach_rate_pct,
    has_store_and_order_time,
    load_bucket,
    order_date,
    summed_breach_counts,
)
from shelfclock.operators.joins import join_summary
from shelfclock.operators.ranking import worst_first


def with_breach_rate(counts: DataFrame) -> DataFrame:
    """Add ``breach_rate_pct``, computed from ``total_orders`` and ``breached_orders``."""
    return counts.withColumn("breach_rate_pct", breach_rate_pct())


def breach_rate(orders: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute order count, breach count and breach rate per group.

    Undelivered orders count toward the total but not as breaches.
    """
    return with_breach_rate(orders.groupBy(*group_cols).agg(*breach_counts()))


def pooled_breach_rate(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the same metrics as ``breach_rate`` from pre-aggregated breach counts."""
    return with_breach_rate(counts.groupBy(*group_cols).agg(*summed_breach_counts()))


def breach_rate_by_store(orders: DataFrame) -> DataFrame:
    """Compute the breach rate per store, highest first. A null store ID forms its own group."""
    return worst_first(breach_rate(orders, "store_id"), "breach_rate_pct", ["store_id"])


def breach_rate_by_condition(
    orders: DataFrame, stores: DataFrame, readings: DataFrame, condition_col: str
) -> DataFrame:
    """Compute the breach rate by ``traffic_level`` or ``weather`` at order time, highest first.

    An order is counted once per reading for its zone and hour, and is excluded if there is none.
    Readings are joined to hourly aggregates to avoid a many-to-many join with individual orders.
    """
    joined = join_summary(
        key_by_zone_hour(readings),
        aggregate_by_zone_hour(orders, stores),
        ZONE_HOUR_KEYS,
    )
    return worst_first(
        pooled_breach_rate(joined, condition_col), "breach_rate_pct", [condition_col]
    )


def breach_rate_by_traffic(
    orders: DataFrame, stores: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute the breach rate by traffic level for the order's zone and hour, highest first."""
    return breach_rate_by_condition(orders, stores, readings, "traffic_level")


def breach_rate_by_load(
    orders: DataFrame, bounds: tuple[int, int] = LOAD_BOUNDS
) -> DataFrame:
    """Compute the breach rate by load bucket (orders per store and clock hour), highest first."""
    bucket = load_bucket(col("total_orders"), bounds).alias("load_bucket")
    rates = pooled_breach_rate(
        aggregate_by_store_hour(orders.filter(has_store_and_order_time())), bucket
    )
    return worst_first(rates, "breach_rate_pct", ["load_bucket"])


def breach_rate_by_day_part(orders: DataFrame) -> DataFrame:
    """Compute the breach rate per daypart, split by weekday and weekend."""
    return breach_rate(
        orders.filter(col("order_time").isNotNull()),
        day_part(col("order_time")).alias("day_part"),
        is_weekend(order_date()).alias("weekend"),
    )


def daily_breach_rate(orders: DataFrame) -> DataFrame:
    """Compute the breach rate per store and order date. Null keys form their own groups."""
    return breach_rate(orders, "store_id", order_date().alias("order_date"))


def breach_trend_daily(orders: DataFrame) -> DataFrame:
    """Compute each store's daily breach rate and its rolling rate over seven calendar days."""
    window_7d = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    return (
        daily_breach_rate(orders.filter(has_store_and_order_time()))
        .withColumns(
            {
                "orders_7d": F.sum("total_orders").over(window_7d),
                "breached_7d": F.sum("breached_orders").over(window_7d),
            }
        )
        .withColumn("breach_rate_7d_pct", breach_rate_pct("breached_7d", "orders_7d"))
        .drop("breached_7d")
    )


def breach_factor_cube(
    orders: DataFrame, stores: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute a cube of breach rates over traffic, rain and load. Null marks a subtotal."""
    hourly_stats = store_hour_conditions(
        orders.filter(has_store_and_order_time()), stores, readings
    ).withColumns(
        {
            "rain": when(is_raining(), "yes").otherwise("no"),
            "load_bucket": load_bucket(col("total_orders")),
        }
    )
    cube = hourly_stats.cube("traffic_level", "rain", "load_bucket").agg(
        *summed_breach_counts()
    )
    return with_breach_rate(cube)


def traffic_adjusted_store_ranking(
    orders: DataFrame, stores: DataFrame, readings: DataFrame
) -> DataFrame:
    """Rank stores by their ratio of observed to expected breaches, highest first.

    Expected breaches are those of an average store under the same traffic and rain. A
    ``breach_ratio`` above 1 indicates lateness that these conditions don't explain.
    """
    condition_cols = ["traffic_level", "rain"]
    store_condition_counts = (
        store_hour_conditions(
            orders.filter(col("store_id").isNotNull()), stores, readings
        )
        .withColumn("rain", is_raining())
        .groupBy("store_id", *condition_cols)
        .agg(*summed_breach_counts())
    )
    baseline_rates = store_condition_counts.groupBy(condition_cols).agg(
        (F.sum("breached_orders") / F.sum("total_orders")).alias("risk")
    )
    expected_breaches = F.sum(col("total_orders") * col("risk"))
    return (
        join_summary(store_condition_counts, baseline_rates, condition_cols)
        .groupBy("store_id")
        .agg(*summed_breach_counts(), expected_breaches.alias("expected_breaches"))
        .withColumn("breach_ratio", try_divide("breached_orders", "expected_breaches"))
        .orderBy(desc_nulls_last("breach_ratio"), "store_id")
    )
