"""Select a restock interval and quantity per store-product pair by backtesting on its demand.

A policy's cost is the sum of expired stock, margin on lost sales and a handling charge per
restock. Its capacity requirement is its peak inventory. Each store's capacity is allocated to the
products with the highest saving per unit of capacity.

The simulation covers the full history. Its calendar contains only dates on which any store had a
sale or restock, so an outlier date adds a single day rather than diluting mean daily demand.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lag,
    lit,
    max_by,
    rint,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from shelfclock.functions.numeric import clip
from shelfclock.inventory.balance import STORE_PRODUCT_KEYS
from shelfclock.inventory.ledger import movements, net_movements
from shelfclock.operators.running import assign_ids, running_totals
from shelfclock.operators.skew import (
    limit_task_size,
    repartition_for_parallelism,
    estimate_task_count,
)
from shelfclock.sources.parquet import materialize


@dataclass(frozen=True)
class PolicySearch:
    """Grid search settings for restock policies.

    ``gaps`` are restock intervals in days. ``covers`` are restock quantities, expressed as
    multiples of the mean demand over the interval.
    """

    gaps: tuple[int, ...] = (2, 3, 5, 7, 10, 14, 18, 30)
    covers: tuple[float, ...] = (0.7, 1.0, 1.3)
    handling_cost: float = 5.0


DEFAULT_SEARCH = PolicySearch()


def build_demand_histories(
    restocks: DataFrame, items: DataFrame, orders: DataFrame
) -> tuple[DataFrame, int]:
    """Return the demand history of each store-product pair, and the number of days covered.

    Includes every pair with a stock movement, along with its mean restock interval and quantity.
    ``demand`` is an array of ``units_out`` by 0-based ``day``, with at most one entry per day.
    """
    is_positive = col("quantity") > 0
    movements_df = movements(
        restocks.filter(is_positive), items.filter(is_positive), orders
    )
    movements_df = net_movements(
        movements_df.dropna(subset="ledger_date"), "ledger_date"
    )
    calendar = materialize(
        assign_ids(movements_df.select("ledger_date").distinct(), "n", ["ledger_date"])
    )
    days = max(1, calendar.count())
    restock_days = count_if(col("units_in") > 0)
    mean_interval, mean_quantity = (
        F.round(try_divide(total, restock_days))
        for total in (lit(days), F.sum("units_in"))
    )
    histories = (
        movements_df.join(
            calendar.select("ledger_date", (col("n") - 1).alias("day")), "ledger_date"
        )
        .transform(
            repartition_for_parallelism,
            *STORE_PRODUCT_KEYS,
            min_tasks=estimate_task_count(movements_df),
        )
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(
            collect_list(struct("day", "units_out")).alias("demand"),
            F.sum("units_out").alias("demand_units"),
            mean_interval.cast("int").alias("current_gap_days"),
            mean_quantity.cast("long").alias("current_quantity"),
        )
    )
    return histories, days


def evaluate_policies(
    histories: DataFrame,
    days: int,
    products: DataFrame,
    search: PolicySearch = DEFAULT_SEARCH,
) -> DataFrame:
    """Simulate waste, lost sales, peak inventory and cost per store-product pair and policy.

    Candidates always include the current policy and not stocking the product (``quantity`` 0).
    If a product is unknown or has no cost or price, the missing unit cost or margin is imputed
    with the mean of the other products.
    """

    def build_policy(interval: Column | int, quantity: Column) -> Column:
        interval = when(quantity > 0, interval).otherwise(days)
        return struct(
            interval.alias("gap_days"), zeroifnull(quantity).alias("quantity")
        )

    current_policy = build_policy(col("current_gap_days"), col("current_quantity"))
    candidates = [current_policy, build_policy(days, lit(0))] + [
        build_policy(
            interval, rint(col("demand_units") * (cover * interval / days)).cast("long")
        )
        for interval in search.gaps
        for cover in search.covers
    ]
    shelf_life = clip(coalesce("shelf_life_days", lit(days + 1)), 0, days + 1)
    outcomes = _build_policy_simulator(days)(
        "demand", shelf_life, array_distinct(array(candidates))
    )
    restock_count = when(col("quantity") > 0, ceil(days / col("gap_days"))).otherwise(0)
    cost = (
        col("wasted_units") * col("waste_cost")
        + col("lost_units") * col("margin")
        + restock_count * search.handling_cost
    )
    return (
        _with_unit_costs(histories, products)
        .select("*", inline(outcomes))
        .select(
            *STORE_PRODUCT_KEYS,
            "gap_days",
            "quantity",
            (struct("gap_days", "quantity") == current_policy).alias("is_current"),
            "demand_units",
            "wasted_units",
            "lost_units",
            "peak_units",
            (rint(cost * 100) / 100).alias("cost"),
        )
    )


def choose_policies(evaluated_policies: DataFrame, stores: DataFrame) -> DataFrame:
    """Select one ``evaluate_policies`` row per store-product pair, subject to store capacity.

    Every pair starts unstocked. Upgrades to policies with higher peak inventory are applied
    greedily by saving per unit of capacity until the combined peaks fill the store, which is
    optimal for the capacity used. Stores with null capacity are unconstrained. This sorts all
    candidates, so the result is materialized eagerly under ``limit_task_size``.
    """
    with limit_task_size(evaluated_policies.sparkSession):
        return materialize(_allocate_store_capacity(evaluated_policies, stores))


def _allocate_store_capacity(
    evaluated_policies: DataFrame, stores: DataFrame
) -> DataFrame:
    current_cost = F.max(when(col("is_current"), col("cost"))).over(
        Window.partitionBy(*STORE_PRODUCT_KEYS)
    )
    steps = _convex_hull_steps(
        evaluated_policies.withColumn("current_cost", current_cost)
    )
    sort_keys = [desc("saving"), "product_id", "peak_units"]
    cumulative_usage = running_totals(
        steps, ["store_id"], sort_keys, {"filled": col("extra_room")}
    )
    exceeds_capacity = (col("filled") > col("capacity")).eqNullSafe(True)
    outcome = struct(
        *evaluated_policies.drop(*STORE_PRODUCT_KEYS, "is_current").columns,
        "current_cost",
    )
    return (
        cumulative_usage.join(stores.select("store_id", "capacity"), "store_id", "left")
        .filter(~exceeds_capacity | (col("quantity") == 0))
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(max_by(outcome, "peak_units").alias("chosen"))
        .select(*STORE_PRODUCT_KEYS, "chosen.*")
        .withColumn("gap_days", when(col("quantity") > 0, col("gap_days")))
    )


def _with_unit_costs(histories: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``waste_cost`` per expired unit and the ``margin`` per unit of lost sales."""
    unit_costs = {
        "waste_cost": col("unit_cost"),
        "margin": col("price") - col("unit_cost"),
    }
    means = products.agg(
        *(zeroifnull(avg(cost)) for cost in unit_costs.values())
    ).first()
    return histories.join(products, "product_id", "left").withColumns(
        {
            name: clip(coalesce(cost, lit(mean)), low=0).cast("double")
            for (name, cost), mean in zip(unit_costs.items(), means)
        }
    )


def _build_policy_simulator(days: int) -> Callable[..., Column]:
    """Build an Arrow UDF that simulates a pair's policies against its demand, selling stock FIFO.

    Each day depends on the previous day's closing stock, so the UDF loops over days. Each
    iteration is vectorized across all pairs and policies in the Arrow batch.
    """

    @arrow_udf(
        "array<struct<gap_days int, quantity bigint, "
        "wasted_units bigint, lost_units bigint, peak_units bigint>>"
    )
    def simulate_policies(
        demand: pa.Array, shelf_life: pa.Array, policies: pa.Array
    ) -> pa.Array:
        day_idx, units = (field.to_numpy() for field in demand.flatten().flatten())
        daily_demand = np.zeros((days + 1, len(demand)), np.int64)
        daily_demand[day_idx, demand.value_parent_indices().to_numpy()] = units

        pair_idx = policies.value_parent_indices().to_numpy()
        interval, quantity = (
            field.to_numpy() for field in policies.flatten().flatten()
        )
        # Precompute daily arrivals and unexpired restock counts per distinct (interval, shelf life).
        schedule_keys = interval * (days + 2) + shelf_life.to_numpy()[pair_idx]
        unique_keys, schedule_idx = np.unique(schedule_keys, return_inverse=True)
        schedule_interval, schedule_shelf_life = np.divmod(unique_keys, days + 2)
        calendar = np.arange(days + 1)[:, np.newaxis]
        arrivals = (calendar % schedule_interval == 0) & (calendar < days)
        expired = (
            np.maximum(calendar - schedule_shelf_life, -1) // schedule_interval + 1
        )
        unexpired = np.maximum(arrivals.cumsum(axis=0) - expired, 0)

        on_hand, sold, peak = np.zeros((3, len(pair_idx)), np.int64)
        for day in range(days + 1):
            on_hand += quantity * arrivals[day].take(schedule_idx)
            np.minimum(
                on_hand, quantity * unexpired[day].take(schedule_idx), out=on_hand
            )
            np.maximum(peak, on_hand, out=peak)
            fulfilled = np.minimum(on_hand, daily_demand[day].take(pair_idx))
            sold += fulfilled
            on_hand -= fulfilled

        wasted = quantity * arrivals.sum(axis=0)[schedule_idx] - sold - on_hand
        outcomes = pa.StructArray.from_arrays(
            [
                interval,
                quantity,
                wasted,
                daily_demand.sum(axis=0)[pair_idx] - sold,
                peak,
            ],
            ["gap_days", "quantity", "wasted_units", "lost_units", "peak_units"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(pair_idx, range(len(demand) + 1)), outcomes
        )

    return simulate_policies


def _convex_hull_steps(evaluated_policies: DataFrame) -> DataFrame:
    """Keep each pair's policies that lie on the lower convex hull of cost against peak inventory.

    Each is the cheapest policy at some price per unit of capacity. ``saving`` is the marginal cost
    reduction per unit of additional capacity (``extra_room``) and decreases with each step.
    """
    cost, peak = col("cost"), col("peak_units")
    peak_window = Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy(
        peak, cost, "quantity", desc("gap_days")
    )
    preceding = peak_window.rowsBetween(Window.unboundedPreceding, -1)
    following = peak_window.rowsBetween(1, Window.unboundedFollowing)
    savings = transform(
        "smaller", lambda other: (other.cost - cost) / (peak - other.peak_units)
    )
    return (
        evaluated_policies.withColumn("beaten", cost >= F.min(cost).over(preceding))
        .filter(~col("beaten").eqNullSafe(True))
        .withColumn("smaller", collect_list(struct(cost, peak)).over(preceding))
        .withColumn("saving", coalesce(array_min(savings), lit(float("inf"))))
        .withColumn("beaten", col("saving") < F.max("saving").over(following))
        .filter(~col("beaten").eqNullSafe(True))
        .withColumn("extra_room", peak - lag(peak, default=0).over(peak_window))
        .drop("beaten", "smaller")
    )
