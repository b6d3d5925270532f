"""Least squares regression of delivery minutes with store fixed effects.

The fixed effects are absorbed by demeaning each term within its store rather than encoded as dummy
columns. This leaves one normal equation per term, regardless of the number of stores.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from shelfclock.delivery.conditions import is_raining, store_hour_conditions
from shelfclock.delivery.estimates import DEFAULT_FORMULA
from shelfclock.functions.clock import seconds_to_minutes
from shelfclock.functions.orders import (
    has_store_and_order_time,
    summed_timing_totals,
    timing_totals,
)
from shelfclock.session import create_literal_df

# Terms are treated as collinear if they differ by less than this fraction of their variance.
_COLLINEARITY_TOLERANCE = 1e-11


def traffic_weather_features() -> dict[str, Column]:
    """Return 0/1 indicators for traffic and rain; the baseline is low traffic in dry weather."""
    return {
        "medium_traffic": (col("traffic_level") == "medium").cast("int"),
        "high_traffic": (col("traffic_level") == "high").cast("int"),
        "rain": is_raining().cast("int"),
    }


def fit_store_fixed_effects(
    group_totals: DataFrame, terms: Sequence[str]
) -> tuple[dict[str, float | None], int]:
    """Return each term's coefficient in minutes per unit, and the number of orders used.

    ``group_totals`` holds ``timed_orders`` and ``timed_seconds`` grouped by store and ``terms``.
    A term with no within-store variation is not identifiable, so its coefficient is None.
    """
    store_window = Window.partitionBy("store_id")
    order_count = col("timed_orders")

    def demean(value: Column) -> Column:
        mean = F.sum(order_count * value.cast("double")).over(store_window) / F.sum(
            order_count
        ).over(store_window)
        varies = F.min(value).over(store_window) < F.max(value).over(store_window)
        return when(varies, value - mean).otherwise(0.0)

    def sum_cross_products(term: str) -> Column:
        return array(
            [F.sum(order_count * col(term) * col(name)) for name in (*terms, "minutes")]
        )

    orders_used, equations = (
        group_totals.filter(order_count > 0)
        .withColumn("minutes", seconds_to_minutes(col("timed_seconds")) / order_count)
        .withColumns({name: demean(col(name)) for name in (*terms, "minutes")})
        .agg(F.sum(order_count), array([sum_cross_products(term) for term in terms]))
        .first()
    )
    coefficients = dict.fromkeys(terms)
    if not orders_used:
        return coefficients, 0

    equations = np.array(equations)
    varying_idx = np.flatnonzero(equations.diagonal())
    scale = np.sqrt(equations.diagonal()[varying_idx])
    correlations = equations[np.ix_(varying_idx, varying_idx)] / np.outer(scale, scale)
    solution = np.linalg.lstsq(
        correlations, equations[varying_idx, -1] / scale, rcond=_COLLINEARITY_TOLERANCE
    )[0]
    coefficients.update(
        zip((terms[i] for i in varying_idx), (solution / scale).tolist())
    )
    return coefficients, orders_used


def delay_factor_regression(
    orders: DataFrame, stores: DataFrame, readings: DataFrame
) -> DataFrame:
    """Estimate the delivery minutes added by traffic, rain and each order of excess load."""
    excess_load = DEFAULT_FORMULA.extra_orders(col("concurrent_orders"))
    terms = {**traffic_weather_features(), "excess_load": excess_load}
    group_totals = (
        store_hour_conditions(
            orders.filter(has_store_and_order_time()),
            stores,
            readings,
            *timing_totals()
        )
        .withColumns(terms)
        .groupBy("store_id", *terms)
        .agg(*summed_timing_totals())
    )
    coefficients, orders_used = fit_store_fixed_effects(group_totals, list(terms))
    rows = [
        (term, coefficient, orders_used) for term, coefficient in coefficients.items()
    ]
    schema = "term string, coefficient double, orders_used bigint"
    return create_literal_df(orders.sparkSession, rows, schema)
