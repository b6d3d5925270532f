import itertools
import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, zeroifnull

from shelfclock.operators.clustering import k_means
from shelfclock.operators.grids import tiled_cross_join
from shelfclock.operators.joins import broadcast_if_small, join_summary
from shelfclock.operators.matching import match_units
from shelfclock.operators.running import (
    assign_ids,
    running_totals,
    running_totals_split_by_skew,
    cumulative_window,
)
from shelfclock.operators.sampling import weighted_sample
from shelfclock.operators.skew import in_hot_group
from shelfclock.operators.subtotals import subtotals
from shelfclock.session import session_settings, create_literal_df
from tests.support.compare import assert_rows, collect_rows
from tests.support.plans import get_query_plan


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the keys are 0, a third null, and the rest uniform."""
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE 1 + id % 500 END AS key",
        "hash(id) % 50 AS place",
        "nullif(hash(id, 1) % 10, 3) AS amount",
    )


def test_in_hot_group_matches_only_skewed_keys(lopsided, as_if_large):
    hot_df = lopsided.filter(in_hot_group(lopsided, ["key"]))
    assert_rows(hot_df.select("key").distinct(), [(0,), (None,)])
    assert in_hot_group(lopsided, ["id"]) is None


@pytest.mark.parametrize("keys", [["key"], ["place"], []])
def test_running_totals_match_window_sum(lopsided, as_if_large, keys):
    order_by = [desc("place"), "id"]
    window_sum = zeroifnull(F.sum("amount").over(cumulative_window(keys, *order_by)))
    totals_df = running_totals(lopsided, keys, order_by, {"total": col("amount")})
    assert_rows(totals_df, collect_rows(lopsided.withColumn("total", window_sum)))


def test_running_totals_split_hot_keys_across_partitions(lopsided, as_if_large):
    _, hot_df = running_totals_split_by_skew(
        lopsided, ["key"], ["id"], {"total": lit(1)}
    )
    partition_counts_df = hot_df.groupBy("key", spark_partition_id()).agg(
        F.count("total").alias("rows")
    )
    assert max(row.rows for row in partition_counts_df.collect()) < 15_000


@pytest.mark.parametrize("partitions", [1, 13])
def test_ids_are_consecutive_regardless_of_partitioning(
    lopsided, as_if_large, partitions
):
    df = lopsided.select("place", "id")
    numbered_df = assign_ids(df.repartition(partitions), "number", ["place", "id"])
    assert_rows(
        numbered_df,
        ((*row, number) for number, row in enumerate(sorted(collect_rows(df)), 1)),
    )


@pytest.mark.parametrize("most_units", [1, 3, 20])
def test_match_units_equals_unit_by_unit_fifo_reference(spark, as_if_large, most_units):
    rng = Random(5)
    supply, demand = (
        [
            (rng.choice(keys), index, rng.randint(1, most_units), index)
            for index in range(60)
        ]
        for keys in ("aaaaaaaabbcdefgh", "aaaaaabbbbdefghi")
    )
    expected = Counter()
    for key in "abcdefghi":
        supply_ids, demand_ids = (
            [
                row_id
                for row_key, _, units, row_id in rows
                if row_key == key
                for _ in range(units)
            ]
            for rows in (supply, demand)
        )
        padded_supply_ids = itertools.chain(supply_ids, itertools.repeat(None))
        expected.update((key, *pair) for pair in zip(padded_supply_ids, demand_ids))

    matches_df = match_units(
        spark.createDataFrame(supply, "key string, turn int, units int, giver int"),
        spark.createDataFrame(demand, "key string, turn int, units int, taker int"),
        ["key"],
        ["turn"],
    )
    assert_rows(matches_df, ((*match, units) for match, units in expected.items()))


@pytest.mark.parametrize("is_hot", [False, True])
def test_match_units_scales_to_large_quantities(spark, request, is_hot):
    if is_hot:
        request.getfixturevalue("as_if_large")
    supply_df = create_literal_df(
        spark, [(1, 1, 10**15, 1)], "key int, turn int, units long, giver int"
    )
    demand_df = create_literal_df(
        spark, [(1, 1, 10**16, 2)], "key int, turn int, units long, taker int"
    )
    matches_df = match_units(supply_df, demand_df, ["key"], ["turn"])
    assert ("_block" in get_query_plan(matches_df)) == is_hot
    assert_rows(matches_df, [(1, 1, 2, 10**15), (1, None, 2, 9 * 10**15)])


@pytest.mark.parametrize("is_small", [False, True])
def test_tiled_cross_join_returns_each_combination_once(spark, request, is_small):
    if not is_small:
        request.getfixturevalue("as_if_large")
    joined_df = tiled_cross_join(spark.range(23).toDF("a"), spark.range(9).toDF("b"))
    assert (
        "Broadcast" in get_query_plan(joined_df)
    ) == is_small and "Cartesian" not in get_query_plan(joined_df)
    assert_rows(joined_df, itertools.product(range(23), range(9)))


def test_join_summary_allows_aqe_skew_join_optimization(spark, lopsided, as_if_large):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join_summary(lopsided, lopsided.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcast_if_small_respects_size_threshold(
    spark, lopsided, as_if_large, max_bytes, is_broadcast
):
    joined_df = lopsided.join(broadcast_if_small(spark.range(100), max_bytes), "id")
    assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast


def test_subtotals_distinguish_null_key_from_grand_total(spark):
    df = create_literal_df(spark, [(1,), (None,), (None,)], "key int")
    totals_df = subtotals(df, {"each": ["key"], "all": []}, F.count("*").alias("rows"))
    assert_rows(totals_df, [("each", 1, 1), ("each", None, 2), ("all", None, 3)])


def test_weighted_sample_follows_fractional_weights(spark):
    weights = {"a": 3.0, "b": 0.8, "c": 0.2, "never": 0.0, "unknown": None}
    candidates_df = create_literal_df(
        spark, weights.items(), "name string, weight double"
    )
    requests_df = spark.range(10_000).withColumn("draws", col("id") % 5)
    sample_counts = Counter(
        row.name
        for row in weighted_sample(requests_df, candidates_df, "name").collect()
    )
    assert sample_counts.total() == 20_000 and set(sample_counts) == set("abc")
    for name, count in sample_counts.items():
        probability = weights[name] / 4
        assert abs(count - 20_000 * probability) < 4 * math.sqrt(
            20_000 * probability * (1 - probability)
        )


def test_k_means_recovers_well_separated_imbalanced_clusters(spark):
    points_df = spark.range(1000).selectExpr(
        "id",
        "CAST(log10(id + 1) AS INT) + 1 AS truth",
        "array(truth + hash(id) % 100 / 4000D, truth % 2 + hash(id, 1) % 100 / 4000D) AS point",
    )
    assert k_means(points_df, "id", "point", 4).filter("cluster <> truth").isEmpty()


def test_k_means_caps_cluster_count_at_number_of_distinct_points(spark):
    points_df = spark.range(9).selectExpr(
        "id", "array((2 - id % 3) / 3, 1 / 7) AS point"
    )
    clustered_df = k_means(points_df, "id", "point", 4).drop("point")
    assert_rows(
        clustered_df, ((point_id, point_id % 3 + 1, 0.0) for point_id in range(9))
    )
