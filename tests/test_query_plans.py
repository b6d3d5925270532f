"""Query plan properties that the core reports rely on to perform at scale."""

import re

from pyspark.sql.functions import spark_partition_id

from shelfclock.delivery import jobs as delivery
from shelfclock.inventory import jobs as inventory
from shelfclock.operators.joins import join_salted
from shelfclock.operators.skew import in_hot_group, repartition_if_small
from shelfclock.quality.jobs import table_profile
from tests.support.plans import get_query_plan


def get_scanned_columns(df) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df, "formatted"))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_load_report_scans_four_columns_once_without_joins(spark, messy_dir):
    report = delivery.breach_rate_by_load(spark, messy_dir)
    assert get_scanned_columns(report) == [
        {"store_id", "order_time", "promised_delivery_time", "actual_delivery_time"}
    ]
    assert "IsNotNull(store_id)" in get_query_plan(report, "formatted")
    assert "Join" not in get_query_plan(report) and "Window" not in get_query_plan(
        report
    )


def test_top_n_report_avoids_full_sort_and_prunes_price_columns(spark, messy_dir):
    report = inventory.top_overstocked(spark, messy_dir)
    assert "TakeOrderedAndProject" in get_query_plan(report)
    assert {"order_id", "store_id"} in get_scanned_columns(report)
    assert {"order_id", "product_id", "quantity"} in get_scanned_columns(report)


def test_orders_are_aggregated_before_joining_stores(spark, messy_dir, as_if_large):
    plan = get_query_plan(delivery.breach_rate_by_traffic(spark, messy_dir))
    below_last_shuffle = plan.partition("FileScan parquet [store_id")[0].rpartition(
        "Exchange"
    )[2]
    assert "partial_count" in below_last_shuffle and "Join" not in below_last_shuffle


def test_restock_plan_broadcasts_products(spark, messy_dir):
    assert "BroadcastHashJoin [_down" in get_query_plan(
        inventory.restock_plan(spark, messy_dir)
    )


def test_table_profile_scans_each_column_separately_without_expand(spark, messy_dir):
    profile = table_profile(spark, messy_dir)
    assert list(map(len, get_scanned_columns(profile))) == [1] * 41
    assert "Expand" not in get_query_plan(profile)


def test_salted_join_distributes_hot_key_and_keeps_each_row_once(spark, as_if_large):
    skewed_df = spark.range(6000).selectExpr("id", "if(id < 3000, 0, id) AS key")
    lookup_df = spark.range(5000).selectExpr("int(id) AS key", "-id AS negated")
    joined_df = join_salted(
        skewed_df, lookup_df, "key", in_hot_group(skewed_df, ["key"]), "left"
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(6000))
    assert all(row.negated == (-row.key if row.key < 5000 else None) for row in rows)
    hot_partition_ids = [row.task for row in rows if row.key == 0]
    assert max(map(hot_partition_ids.count, set(hot_partition_ids))) < 1000


def test_repartitions_only_when_there_are_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    parallel_df = spark.range(1000, numPartitions=cores)
    assert repartition_if_small(parallel_df, "id") is parallel_df
    repartitioned_df = repartition_if_small(spark.range(1000, numPartitions=1), "id")
    ids, partition_ids = zip(
        *repartitioned_df.select("id", spark_partition_id()).collect()
    )
    assert sorted(ids) == list(range(1000)) and len(set(partition_ids)) >= cores
