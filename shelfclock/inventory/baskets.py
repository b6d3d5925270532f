"""Market basket analysis: frequent itemsets of products ordered together."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    explode,
    product,
    size,
)

from shelfclock.operators.joins import broadcast_if_small, union_all
from shelfclock.sources.parquet import materialize


def frequent_baskets(
    items: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 10,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` products, with exact basket counts.

    ``lift`` is the ratio of an itemset's observed support to the support expected if its products
    were chosen independently.
    """
    if max_size < 2:
        raise ValueError("a set has at least two products")
    lines = items.select("order_id", "product_id").dropna()
    total_orders = lines.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(total_orders * min_support))
    # Products on fewer than ``min_count`` lines cannot be in a frequent itemset. Pruning them
    # caps the basket size at the mean basket size divided by ``min_support``.
    frequent_products = materialize(
        lines.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    baskets = materialize(
        lines.join(broadcast_if_small(frequent_products), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(collect_set("product_id").alias("basket"))
        .drop("order_id")
    )
    singletons, *larger_itemsets = islice(
        _find_frequent_itemsets(baskets, min_count), max_size
    )

    support = col("baskets") / total_orders
    product_support = singletons.select(
        col("products")[0].alias("product"), support.alias("share")
    )
    return (
        union_all(larger_itemsets)
        .withColumn("product", explode("products"))
        .join(product_support, "product")
        .groupBy("products", "baskets")
        .agg(product("share").alias("by_chance"))
        .select(
            array_join("products", ",").alias("product_set"),
            size("products").alias("set_size"),
            "baskets",
            (support / col("by_chance")).alias("lift"),
        )
    )


def _find_frequent_itemsets(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield the itemsets in at least ``min_count`` baskets, one DataFrame per size from 1 upward.

    Uses Apriori-style pruning: each frequent itemset in a basket is extended with a higher product
    ID from that basket, and the candidate is kept only if it is also frequent without its lowest
    ID. Candidates are generated in the task that reads the basket, so only counts are shuffled.
    FP-growth cannot limit itemset size and would enumerate every subset of a large, recurring
    basket.
    """
    item_cols = ["product_1"]
    candidates = baskets.withColumn(item_cols[0], explode("basket"))
    while True:
        counts = candidates.groupBy(item_cols).agg(count("*").alias("baskets"))
        counts = materialize(counts.filter(col("baskets") >= min_count))
        yield counts.select(array(item_cols).alias("products"), "baskets")

        frequent_itemsets = broadcast_if_small(counts.select(item_cols))
        next_col = f"product_{len(item_cols) + 1}"
        suffix_cols = [*item_cols[1:], next_col]
        candidates = (
            candidates.join(frequent_itemsets, item_cols, "left_semi")
            .withColumn(next_col, explode("basket"))
            .filter(col(next_col) > col(item_cols[-1]))
            .join(frequent_itemsets.toDF(*suffix_cols), suffix_cols, "left_semi")
        )
        item_cols = [*item_cols, next_col]
