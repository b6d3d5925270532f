"""Segment stores by category sales mix, so that similar stores can share an assortment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from shelfclock.inventory.balance import get_sales_lines
from shelfclock.operators.clustering import k_means
from shelfclock.sources.parquet import materialize

NUM_SEGMENTS = 4


def build_category_profiles(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each store's ``line_count`` and ``profile``, its share of sales lines per category."""
    product_categories = products.select("product_id", "category").dropna()
    categories = product_categories.agg(sort_array(collect_set("category"))).scalar()

    def category_share(category: Column) -> Column:
        return zeroifnull(try_element_at("lines", category)) / col("line_count")

    return (
        get_sales_lines(items, orders)
        .join(product_categories, "product_id")
        .groupBy("store_id", "category")
        .count()
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("line_count"),
            map_from_entries(collect_list(struct("category", "count"))).alias("lines"),
        )
        .withColumn("categories", categories)
        .select(
            "store_id",
            "line_count",
            transform("categories", category_share).alias("profile"),
        )
    )


def cluster_stores(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster the output of ``build_category_profiles`` into segments.

    ``distance`` is the store's distance from its segment's centroid; higher means less typical.
    """
    clustered = k_means(materialize(profiles), "store_id", "profile", num_segments)
    return clustered.select(
        "store_id", "line_count", col("cluster").alias("segment"), "distance"
    )
