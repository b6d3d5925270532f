"""Task count must scale with stock movement volume, without changing task size or results."""

import math
import re

import pytest
from shelfclock.models.restock_policy import build_demand_histories
from shelfclock.operators import skew
from shelfclock.sources import parquet
from shelfclock.sources.dataset import Dataset
from tests.support.plans import get_query_plan

ROWS_PER_TASK = 8


@pytest.fixture
def tiny_tasks(monkeypatch) -> None:
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


def get_pair_shuffle_partitions(df) -> list[int]:
    shuffle_pattern = r"hashpartitioning\(store_id#\w+, product_id#\w+, (\d+)\)"
    return [int(count) for count in re.findall(shuffle_pattern, get_query_plan(df))]


def test_demand_history_partition_count_scales_with_total_days(
    spark, messy_dir, tiny_tasks
):
    dataset = Dataset(spark, messy_dir)
    histories, _ = build_demand_histories(
        dataset.restocks, dataset.items, dataset.orders
    )
    (num_partitions,) = get_pair_shuffle_partitions(histories)
    assert num_partitions * ROWS_PER_TASK >= sum(
        len(row.demand) for row in histories.collect()
    )
