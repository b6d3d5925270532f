"""Delivery network coverage: stores per city and riders per store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, sort_array

from shelfclock.operators.joins import union_all


def collect_sorted_set(col_name: str) -> Column:
    """Aggregate a column into an ascending array of its distinct non-null values."""
    return sort_array(collect_set(col_name))


def city_store_lists(stores: DataFrame) -> DataFrame:
    """Return the store count, store IDs and distinct zones for each city."""
    return (
        stores.filter(col("city").isNotNull())
        .groupBy("city")
        .agg(
            count("*").alias("store_count"),
            collect_sorted_set("store_id").alias("store_ids"),
            collect_sorted_set("zone").alias("zones"),
        )
    )


def store_rider_lists(riders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the riders assigned to each store, including stores that appear only in ``riders``."""
    return (
        union_all([riders.select("store_id", "rider_id"), stores.select("store_id")])
        .filter(col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            count("rider_id").alias("rider_count"),
            collect_sorted_set("rider_id").alias("rider_ids"),
        )
    )
