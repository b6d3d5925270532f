"""Rows that keep every constraint and are wrong all the same."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, lit, when

from shelfclock.functions.orders import order_date
from shelfclock.operators.joins import join_salted, join_summary
from shelfclock.operators.skew import in_hot_group
from shelfclock.quality.profile import per_table
from shelfclock.schema import Table
from shelfclock.sources.parquet import materialize


def find_duplicate_records(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Rows that equal a row with a lower key in every other column, null equalling null.

    ``copies`` is the size of the whole set, the original included.
    """

    def later_copies(table: Table, rows: DataFrame) -> DataFrame:
        content = table.columns[1:]
        # Once stored, a few sets are known to be few, and the rows need no second shuffle.
        sets = materialize(
            rows.groupBy(*content)
            .agg(F.min(table.key).alias("original_key"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        return (
            join_summary(rows, sets, content)
            .filter(col(table.key) != col("original_key"))
            .select(col(table.key).alias("row_key"), "original_key", "copies")
        )

    return per_table(tables, later_copies)


def audit_order_consistency(
    orders: DataFrame, stores: DataFrame, riders: DataFrame, items: DataFrame
) -> DataFrame:
    """One row per order and rule that it breaks. What is null or unknown breaks no rule."""
    rules = {
        "delivered_before_placed": col("actual_delivery_time") < col("order_time"),
        "store_not_open": order_date() < col("opening_date"),
        "rider_not_joined": order_date() < col("join_date"),
        "rider_of_other_store": col("home_store_id") != col("store_id"),
        "no_lines": col("has_lines").isNull(),
    }
    broken = array_compact(array([when(holds, name) for name, holds in rules.items()]))
    with_lines = items.select("order_id").distinct().withColumn("has_lines", lit(True))
    parents = {
        "rider_id": riders.withColumnRenamed("store_id", "home_store_id"),
        "store_id": stores.select("store_id", "opening_date"),
    }
    facts = orders.select("order_id", *parents, "order_time", "actual_delivery_time")
    facts = facts.join(with_lines, "order_id", "left")
    for key, parent in parents.items():
        is_hot = in_hot_group(orders, [key])
        facts = join_salted(facts, parent.dropna(subset=key), key, is_hot, "left")
    return facts.select("order_id", explode(broken).alias("rule_name"), "store_id")
