"""Customer impact of late orders: breach streaks and approximate distinct customer counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    when,
)

from shelfclock.functions.clock import week_start
from shelfclock.functions.orders import (
    is_breached,
    has_store_and_order_time,
    order_date,
    summed_breach_counts,
)
from shelfclock.operators.running import running_totals
from shelfclock.operators.subtotals import subtotals

# A sketch has up to 2^14 registers: at most 16 KB, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def repeat_breach_customers(
    orders: DataFrame, customers: DataFrame, min_streak: int = 3
) -> DataFrame:
    """Return customers with at least ``min_streak`` consecutive late orders, across all stores.

    ``current_streak`` is the number of consecutive late orders ending at their most recent order.
    """
    order_history = orders.dropna(subset=["customer_id", "order_time"]).select(
        "customer_id", "order_time", "order_id", is_breached().alias("breached")
    )
    # The running count of non-breached orders is constant within a streak, so it serves as its ID.
    orders_with_streak = running_totals(
        order_history,
        ["customer_id"],
        ["order_time", "order_id"],
        {"streak_no": (~col("breached")).cast("int")},
        sized_by=order_history,
    )
    return (
        orders_with_streak.groupBy("customer_id", "streak_no")
        .agg(
            count("*").alias("total_orders"),
            count_if("breached").alias("breached_orders"),
        )
        .groupBy("customer_id")
        .agg(
            *summed_breach_counts(),
            F.max("breached_orders").alias("longest_streak"),
            max_by("breached_orders", "streak_no").alias("current_streak"),
        )
        .filter(col("longest_streak") >= min_streak)
        .join(customers, "customer_id", "left")
        .select(
            "customer_id",
            "city",
            "total_orders",
            "breached_orders",
            "longest_streak",
            "current_streak",
        )
    )


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches per store and date of all customers and those with late orders."""
    customer_id = col("customer_id")
    return (
        orders.filter(has_store_and_order_time() & customer_id.isNotNull())
        .groupBy("store_id", order_date().alias("order_date"))
        .agg(
            count("*").alias("total_orders"),
            hll_sketch_agg(customer_id, HLL_LG_CONFIG_K).alias("customers"),
            hll_sketch_agg(when(is_breached(), customer_id), HLL_LG_CONFIG_K).alias(
                "breached_customers"
            ),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct customers per store, per week and overall."""
    return subtotals(
        sketches.withColumn("week_start", week_start(col("order_date"))),
        {"store": ["store_id"], "week": ["week_start"], "total": []},
        F.sum("total_orders").alias("total_orders"),
        *(
            hll_sketch_estimate(hll_union_agg(sketch_col)).alias(sketch_col)
            for sketch_col in ("customers", "breached_customers")
        ),
    )
