"""Test model fits against dense linear algebra, and predictions against holdout weeks."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, isnotnull, lit

from shelfclock.models import jobs
from shelfclock.models.checkout import DeliveryTimeModel
from shelfclock.models.effects import store_rider_effects
from shelfclock.models.regression import fit_store_fixed_effects
from shelfclock.schema import ITEMS, ORDERS
from shelfclock.session import create_literal_df
from tests.support.compare import collect_rows
from tests.support.tables import NOON, order, write_tables

IS_HOLDOUT = "order_date > (SELECT max(order_time)::DATE - 14 FROM delivery_orders)"


@pytest.fixture(params=["messy_dir", "realistic_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_collinear_terms_split_effect_and_constant_terms_have_no_coefficient(spark):
    aggregates_df = create_literal_df(
        spark,
        [(1, 0, 0, 7, 3, 1800), (1, 1, 1, 7, 1, 840), (2, 1, 1, 9, 1, 60)],
        "store_id int, a int, b int, fixed int, timed_orders int, timed_seconds int",
    )
    coefficients, num_observations = fit_store_fixed_effects(
        aggregates_df, ["a", "b", "fixed"]
    )
    assert coefficients == {"a": pytest.approx(2), "b": pytest.approx(2), "fixed": None}
    assert num_observations == 5
    assert fit_store_fixed_effects(aggregates_df, ["fixed"]) == ({"fixed": None}, 5)


def test_forecast_outperforms_naive_two_week_baseline(spark, realistic_dir):
    forecast = jobs.demand_forecast(spark, realistic_dir).toPandas()
    baseline_error = (forecast.actual_units - forecast.previous_units).abs().sum()
    assert (
        forecast.actual_units - forecast.forecast_units
    ).abs().sum() <= 0.9 * baseline_error


@pytest.mark.parametrize("job", [jobs.delivery_time_model, jobs.breach_risk_model])
def test_model_predicts_with_empty_training_set(spark, tmp_path, job):
    predictions_df = job(
        spark,
        write_tables(tmp_path, {ORDERS: [order(NOON), order(NOON, store_id=None)]}),
    )
    assert predictions_df.where(isnotnull(predictions_df[-1])).count() == 2


def test_store_segments_are_independent_of_file_layout(spark, messy_dir, scattered_dir):
    single_file_df, multi_file_df = (
        jobs.store_segments(spark, data_dir) for data_dir in (messy_dir, scattered_dir)
    )
    assert sorted(collect_rows(single_file_df)) == sorted(collect_rows(multi_file_df))


def test_delivery_time_model_extrapolates_load_and_is_robust_to_outliers(spark):
    def build_features(load_expr: str):
        return spark.range(2000).selectExpr(
            "1L AS store_id",
            "'low' AS traffic_level",
            "'Clear' AS weather",
            f"{load_expr} AS recent_orders",
            "TIMESTAMP_NTZ '2025-03-03 12:00' AS order_time",
            "if(id % 97 = 0, 500000, 70 + recent_orders / 2) AS minutes",
        )

    delivery_time = col("order_time") + col("minutes") * lit(timedelta(minutes=1))
    model = DeliveryTimeModel.train(
        build_features("id % 50").withColumn("actual_delivery_time", delivery_time)
    )
    scored_df = model.predict(build_features("if(id = 0, 30, 100)"))
    predictions = dict(scored_df.select("recent_orders", "predicted_minutes").collect())
    assert predictions == pytest.approx({30: 85, 100: 120}, abs=1)
