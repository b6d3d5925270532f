"""Jointly estimate store and rider effects on delivery time using ridge regression.

Most riders work at a single store, so alternating between the two sets of effects would converge
slowly. Instead, the rider effects are eliminated in closed form and the reduced system for the
stores is solved by the conjugate gradient method. Vectors are stored in DataFrames with one row
per store; only scalar aggregates are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from shelfclock.functions.clock import seconds_to_minutes
from shelfclock.functions.orders import (
    has_valid_duration,
    summed_timing_totals,
    timing_totals,
)
from shelfclock.operators.joins import join_summary, union_all
from shelfclock.sources.parquet import materialize, release_materialized

MAX_ITERATIONS = 500


def store_rider_effects(
    orders: DataFrame, penalty: float = 10.0, tolerance: float = 0.02
) -> DataFrame:
    """Estimate the minutes that each store and rider adds relative to the mean delivery time.

    Minimises the sum of squared residuals plus ``penalty`` times the sum of squared effects, which
    shrinks effects with few orders toward zero. Each effect is within ``tolerance`` of the optimum.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects are not unique")
    rider_stores = materialize(_aggregate_rider_stores(orders, penalty))
    store_effects = _solve_store_effects(rider_stores, penalty, tolerance)
    order_count = F.sum("timed_orders")
    residual_sum = F.sum(col("excess") - col("timed_orders") * col("effect"))
    rider_effects = (
        rider_stores.join(store_effects.select("store_id", "effect"), "store_id")
        .groupBy("rider_id")
        .agg(
            order_count.alias("timed_orders"),
            (residual_sum / (order_count + penalty)).alias("effect"),
        )
    )
    return union_all(
        effects_df.select(
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("member_id"),
            "timed_orders",
            col("effect").alias("effect_minutes"),
        )
        for kind, effects_df in {"store": store_effects, "rider": rider_effects}.items()
    )


def _aggregate_rider_stores(orders: DataFrame, penalty: float) -> DataFrame:
    """Aggregate delivery times by store and rider.

    ``excess`` is the total minutes above the global mean, and ``rider_excess`` is the rider's total
    across all stores. ``pull`` is the drop in the rider effect per unit rise in the store effect.
    """
    rider_stores = materialize(
        orders.dropna(subset=["store_id", "rider_id"])
        .filter(has_valid_duration())
        .groupBy("store_id", "rider_id")
        .agg(*timing_totals())
    )
    mean = rider_stores.agg(
        seconds_to_minutes(F.sum("timed_seconds")) / F.sum("timed_orders")
    ).first()[0]
    excess = seconds_to_minutes(col("timed_seconds")) - col("timed_orders") * mean
    rider_totals = (
        rider_stores.groupBy("rider_id")
        .agg(*summed_timing_totals())
        .select(
            "rider_id", col("timed_orders").alias("rides"), excess.alias("rider_excess")
        )
    )
    return join_summary(rider_stores, rider_totals, ["rider_id"]).withColumns(
        {"excess": excess, "pull": col("timed_orders") / (col("rides") + penalty)}
    )


def _solve_store_effects(
    rider_stores: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for each store's ``effect`` using Jacobi-preconditioned conjugate gradients.

    Each row of the system is diagonally dominant by its ``margin``. The largest ratio of absolute
    residual to margin therefore bounds the error in any effect and is the stopping criterion.
    """
    order_count = col("timed_orders")
    rider_weight = col("pull")
    state = rider_stores.groupBy("store_id").agg(
        F.sum(order_count).alias("timed_orders"),
        (penalty + F.sum(order_count * (1 - rider_weight))).alias("diagonal"),
        (penalty + F.sum(penalty * rider_weight)).alias("margin"),
        F.sum(col("excess") - rider_weight * col("rider_excess")).alias("residual"),
        lit(0.0).alias("effect"),
        lit(0.0).alias("direction"),
    )
    multi_store_riders = rider_stores.filter(order_count < col("rides"))
    residual = col("residual")
    direction = col("direction")
    matvec = col("change")
    scaled_residual = residual / col("diagonal")

    prev_norm_sq, prev_state = float("inf"), state
    for _ in range(MAX_ITERATIONS):
        error_bound = F.max(F.abs(residual) / col("margin"))
        norm_sq, max_error = state.agg(
            F.sum(residual * scaled_residual), zeroifnull(error_bound)
        ).first()
        if max_error <= tolerance:
            return state
        state = state.withColumn(
            "direction", scaled_residual + norm_sq / prev_norm_sq * direction
        )
        state = materialize(_with_matvec_product(state, multi_store_riders))
        release_materialized(prev_state)
        prev_state = state
        step = norm_sq / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        prev_norm_sq = norm_sq
    raise RuntimeError(
        f"the store effects did not settle within {MAX_ITERATIONS} steps"
    )


def _with_matvec_product(state: DataFrame, multi_store_riders: DataFrame) -> DataFrame:
    """Add ``change``, the product of the system matrix and the ``direction`` vector.

    Only riders who work at multiple stores contribute off-diagonal terms.
    """
    weighted_direction = col("pull") * col("direction")
    joined = multi_store_riders.join(state.select("store_id", "direction"), "store_id")
    rider_totals = joined.groupBy("rider_id").agg(
        F.sum(weighted_direction).alias("drawn")
    )
    off_diagonal = (
        join_summary(joined, rider_totals, ["rider_id"])
        .groupBy("store_id")
        .agg(
            F.sum(col("timed_orders") * (col("drawn") - weighted_direction)).alias(
                "by_others"
            )
        )
    )
    diagonal_term = col("diagonal") * col("direction")
    return (
        state.join(off_diagonal, "store_id", "left")
        .withColumn("change", diagonal_term - zeroifnull("by_others"))
        .drop("by_others")
    )
