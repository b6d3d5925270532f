"""All-time supply and demand per store and product."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfclock.functions.numeric import percent
from shelfclock.functions.stock import MATCHED_BAND, stock_label

STORE_PRODUCT_KEYS = ("store_id", "product_id")


def get_sales_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``store_id`` and ``order_time`` to order lines, dropping null stores and products."""
    orders_with_store = orders.filter(col("store_id").isNotNull())
    return items.filter(col("product_id").isNotNull()).join(
        orders_with_store.select("order_id", "store_id", "order_time"), "order_id"
    )


def aggregate_supply(restocks: DataFrame) -> DataFrame:
    """Compute ``total_stocked`` per store and product. Null keys form their own groups."""
    return restocks.groupBy(*STORE_PRODUCT_KEYS).agg(
        F.sum("quantity").alias("total_stocked")
    )


def demand(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute ``total_sold`` per store and product, which is null if all quantities are null."""
    return (
        get_sales_lines(items, orders)
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(F.sum("quantity").alias("total_sold"))
    )


def stock_balance(
    restocks: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute supply, demand and surplus for every stocked pair, including those with no sales.

    ``surplus_pct`` is relative to stock, so it has no lower bound and is null without stock.
    Both sides are aggregated before the join, because joining the raw rows would cause fan-out.
    """
    return (
        aggregate_supply(restocks)
        .join(demand(items, orders), list(STORE_PRODUCT_KEYS), "left")
        .fillna({"total_sold": 0})
        .withColumn("surplus_units", col("total_stocked") - col("total_sold"))
        .withColumn("surplus_pct", percent(col("surplus_units"), col("total_stocked")))
    )


def stock_status(
    balance: DataFrame, band: tuple[Decimal, Decimal] = MATCHED_BAND
) -> DataFrame:
    """Add a ``status`` label to ``stock_balance`` rows, dropping null stores and products."""
    status = stock_label(col("total_stocked"), col("total_sold"), band)
    return balance.dropna(subset=STORE_PRODUCT_KEYS).withColumn("status", status)
