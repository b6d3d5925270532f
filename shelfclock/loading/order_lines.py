"""Maintenance for orders and order lines: recompute order values and assign sequential line IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, zeroifnull

from shelfclock.functions.numeric import MONEY_TOTAL_TYPE
from shelfclock.operators.running import assign_ids


def order_totals(items: DataFrame) -> DataFrame:
    """Return ``line_count`` and ``lines_value`` per order.

    Lines with a null quantity or price are counted but excluded from ``lines_value``.
    """
    lines_value = F.sum(col("quantity") * col("price_at_order")).cast(MONEY_TOTAL_TYPE)
    return items.groupBy("order_id").agg(
        count("*").alias("line_count"), lines_value.alias("lines_value")
    )


def with_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Recompute ``order_value`` from the order lines; it is null for orders with no lines.

    Also adds the original value as ``recorded_value``, the ``line_count`` and a ``changed`` flag.
    """
    recomputed_value = col("lines_value")
    recorded_value = col("order_value")
    return (
        orders.drop("line_count")
        .join(order_totals(items), "order_id", "left")
        .withColumns(
            {
                "order_value": recomputed_value,
                "line_count": zeroifnull("line_count"),
                "recorded_value": recorded_value,
                "changed": ~recomputed_value.eqNullSafe(recorded_value),
            }
        )
        .drop("lines_value")
    )


def renumber_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Assign sequential line IDs from 1, sorted by order time with nulls last."""
    items_with_time = items.select("order_item_id", "order_id").join(
        orders.select("order_id", "order_time"), "order_id", "left"
    )
    sort_keys = [
        asc_nulls_last(name) for name in ("order_time", "order_id", "order_item_id")
    ]
    numbered = assign_ids(items_with_time, "new_item_id", sort_keys)
    return numbered.select("order_item_id", "order_id", "new_item_id")
