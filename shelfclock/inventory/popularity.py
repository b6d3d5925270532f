"""Product popularity: heavy-hitter store-product pairs and weighted sampling for shelf checks."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from shelfclock.functions.labels import map_values
from shelfclock.functions.orders import has_store_and_order_time, order_date
from shelfclock.inventory.balance import STORE_PRODUCT_KEYS, get_sales_lines
from shelfclock.operators.sampling import DEFAULT_SEED, weighted_sample
from shelfclock.sources.parquet import materialize


def find_heavy_hitter_pairs(
    items: DataFrame, orders: DataFrame, min_share: Decimal = Decimal("0.0005")
) -> DataFrame:
    """Return the store-product pairs that account for at least ``min_share`` of all order lines.

    Counts are exact. The join to orders dominates the cost, so an approximate sketch would save
    too little on the aggregation to justify its error.
    """
    counts = materialize(
        get_sales_lines(items, orders)
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(count("*").alias("lines"))
    )
    return counts.withColumn("all_lines", counts.agg(F.sum("lines")).scalar()).filter(
        col("lines") >= col("all_lines") * lit(min_share)
    )


def weights_by_sales(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return each product that has sales, with its order line count as ``weight``."""
    line_counts = items.groupBy("product_id").agg(count("*").alias("weight"))
    return line_counts.join(products, "product_id", "left_semi")


def weights_by_category(
    products: DataFrame, category_weights: Mapping[str, float]
) -> DataFrame:
    """Return each product with its category's ``weight``, or null for an unlisted category."""
    return products.select(
        "product_id", map_values(col("category"), category_weights).alias("weight")
    )


def shelf_check_sample(
    orders: DataFrame, weights: DataFrame, max_draws: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample products to check per store and order date: one per order, up to ``max_draws``.

    Each draw selects a product with probability proportional to its ``weight``.
    """
    draw_counts = (
        orders.filter(has_store_and_order_time())
        .groupBy("store_id", order_date().alias("order_date"))
        .agg(least(count("*"), lit(max_draws)).alias("draws"))
    )
    return weighted_sample(draw_counts, weights, "product_id", seed)
