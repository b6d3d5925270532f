"""Statistics that can be collected during a write must not trigger another scan."""

from collections.abc import Callable
from uuid import uuid4

import pytest
from shelfclock.operators import running, skew
from shelfclock.operators.matching import match_units
from shelfclock.schema import CUSTOMERS, ITEMS, ORDERS, RESTOCKS, STORED_TABLES
from tests.support.compare import assert_rows
from tests.support.plans import get_query_plan
from tests.support.tables import order


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def make_skewed_units(spark, id_column: str):
    """Build skewed rows: 20% with key 0, 20% with a null key, and the rest over many keys."""
    key_expr = "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE 1 + id % 500 END AS key"
    return spark.range(60_000).selectExpr(
        key_expr, "id AS turn", "1 AS units", f"id AS {id_column}"
    )


def test_matching_detects_hot_keys_from_small_sample(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10_000)
    calls = []

    def spy_in_hot_group(sample, keys):
        calls.append((sample, skew.in_hot_group(sample, keys)))
        return calls[-1][1]

    monkeypatch.setattr(running, "in_hot_group", spy_in_hot_group)
    supply = make_skewed_units(spark, "giver")
    demand = make_skewed_units(spark, "taker")
    matches = match_units(supply, demand, ["key"], ["turn"])

    ((sample, is_hot),) = calls
    assert sample.table_rows == 120_000 and 1000 < sample.drawn.count() < 1400
    assert "PartitionFilters: [isnotnull(_drawn" in get_query_plan(sample.drawn)
    assert_rows(supply.filter(is_hot).select("key").distinct(), [(0,), (None,)])
    assert_rows(matches, supply.select("key", "turn", "giver", "units").collect())


def test_matching_runs_no_extra_job_to_count_rows(spark):
    supply = make_skewed_units(spark, "giver")
    demand = make_skewed_units(spark, "taker")
    assert (
        count_spark_jobs(spark, lambda: match_units(supply, demand, ["turn"], ["key"]))
        <= 3
    )
