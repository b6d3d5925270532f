"""Test the approximation and sampling jobs against exact counts."""

import math

import pytest

from shelfclock.delivery import jobs as delivery
from shelfclock.inventory import jobs as inventory
from shelfclock.schema import PRODUCTS
from tests.support.compare import assert_rows, collect_rows


@pytest.fixture(params=["messy_dir", "realistic_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job", [delivery.stratified_order_sample, inventory.weighted_product_sample]
)
def test_sample_depends_only_on_seed(spark, messy_dir, scattered_dir, job):
    sample = collect_rows(job(spark, messy_dir))
    assert_rows(job(spark, scattered_dir), sample)
    assert set(collect_rows(job(spark, messy_dir, seed=7))) != set(sample)


def test_product_sample_respects_category_weights(spark, messy, messy_dir):
    sample = inventory.weighted_product_sample(
        spark, messy_dir, category_weights={"Dairy": 0.8}
    )
    dairy_ids = {
        row["product_id"] for row in messy[PRODUCTS] if row["category"] == "Dairy"
    }
    assert dairy_ids and {row.product_id for row in sample.collect()} == dairy_ids


def test_small_stratified_sample_is_prefix_of_large_sample(spark, realistic_dir):
    small, large = (
        delivery.stratified_order_sample(spark, realistic_dir, n) for n in (25, 1500)
    )
    assert large.agg({"pick_no": "max"}).first()[0] == 1500
    prefix_df = large.filter("pick_no <= 25").drop("sample_weight")
    assert_rows(prefix_df, collect_rows(small.drop("sample_weight")))
