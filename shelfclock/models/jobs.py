"""Modelling jobs that read their input tables from a data directory.

Prediction jobs use the last two weeks of orders as a holdout set, so their output includes both
predicted and actual values.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub

from shelfclock.functions.clock import date_literal
from shelfclock.functions.orders import (
    delivery_minutes,
    is_breached,
    has_valid_duration,
    order_date,
)
from shelfclock.models import (
    effects,
    forecast,
    regression,
    restock_policy,
    roster,
    segments,
)
from shelfclock.models.checkout import (
    ORDER_TIME_COLUMNS,
    BreachRiskModel,
    DeliveryTimeModel,
    build_checkout_features,
)
from shelfclock.models.restock_policy import DEFAULT_SEARCH, PolicySearch
from shelfclock.sources.dataset import Dataset
from shelfclock.sources.parquet import materialize, resolve_output_folder

HOLDOUT_DAYS = 14


def _get_holdout_start_date(orders: DataFrame) -> date | None:
    return orders.agg(date_sub(F.max(order_date()), HOLDOUT_DAYS - 1)).first()[0]


def _split_train_holdout(data: Dataset) -> tuple[DataFrame, DataFrame]:
    features = materialize(
        build_checkout_features(data.orders, data.stores, data.readings)
    )
    is_holdout = order_date() >= date_literal(_get_holdout_start_date(data.orders))
    return features.filter(~is_holdout), features.filter(is_holdout)


def delay_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minutes added by traffic, rain and load, controlling for store fixed effects."""
    data = Dataset(spark, data_dir)
    return regression.delay_factor_regression(data.orders, data.stores, data.readings)


def store_rider_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose differences in delivery time into store and rider effects."""
    return effects.store_rider_effects(Dataset(spark, data_dir).orders)


def delivery_time_model(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Train and save ``delivery_time_model``, then predict delivery minutes for the holdout set."""
    train_df, holdout_df = _split_train_holdout(Dataset(spark, data_dir))
    model_dir = f"{resolve_output_folder(spark, destination)}/delivery_time_model"
    DeliveryTimeModel.train(train_df).save(model_dir)
    scored = DeliveryTimeModel.load(spark, model_dir).predict(
        holdout_df.filter(has_valid_duration())
    )
    actual = delivery_minutes().alias("actual_minutes")
    return scored.select("order_id", actual, "predicted_minutes")


def breach_risk_model(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Train and save ``breach_risk_model``, then score the holdout set."""
    train_df, holdout_df = _split_train_holdout(Dataset(spark, data_dir))
    model_dir = f"{resolve_output_folder(spark, destination)}/breach_risk_model"
    BreachRiskModel.train(train_df.dropna(subset=ORDER_TIME_COLUMNS)).save(model_dir)
    scored = BreachRiskModel.load(spark, model_dir).predict(
        holdout_df.dropna(subset=ORDER_TIME_COLUMNS)
    )
    return scored.select(
        "order_id", is_breached().alias("breached"), "breach_probability"
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand per store and product for the holdout period, using earlier sales."""
    data = Dataset(spark, data_dir)
    start = _get_holdout_start_date(data.orders)
    return forecast.forecast_demand(data.items, data.orders, start, HOLDOUT_DAYS)


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by their product category mix."""
    data = Dataset(spark, data_dir)
    return segments.cluster_stores(
        segments.build_category_profiles(data.items, data.orders, data.products)
    )


def restock_policy_search(
    spark: SparkSession, data_dir: str, search: PolicySearch = DEFAULT_SEARCH
) -> DataFrame:
    """Select the restock interval and quantity with the lowest simulated cost per store-product."""
    data = Dataset(spark, data_dir)
    histories, days = restock_policy.build_demand_histories(
        data.restocks, data.items, data.orders
    )
    evaluated_policies = restock_policy.evaluate_policies(
        histories, days, data.products, search
    )
    return restock_policy.choose_policies(evaluated_policies, data.stores)


def rider_roster_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rider the daily shift and store in their zone that most reduces lateness."""
    data = Dataset(spark, data_dir)
    shift_slots = roster.build_shift_slots(
        data.orders, data.stores, data.readings, data.riders
    )
    return roster.build_rider_roster(data.riders, data.stores, shift_slots)
