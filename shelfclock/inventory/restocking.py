"""Restock planning from per-store demand, and cadence analysis of past restocks."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    least,
    lit,
    sequence,
    when,
)

from shelfclock.functions.clock import add_days, date_literal
from shelfclock.functions.numeric import clip, truncating_divide
from shelfclock.functions.stock import batch_label, is_perishable
from shelfclock.inventory.balance import STORE_PRODUCT_KEYS
from shelfclock.operators.grids import tiled_cross_join
from shelfclock.operators.joins import join_summary
from shelfclock.operators.running import running_totals
from shelfclock.operators.skew import repartition_for_parallelism

HORIZON_DAYS = 90
# Default demand for a pair with no sales, and the minimum restock quantity, in units.
DEFAULT_DEMAND = 30
MIN_RESTOCK_UNITS = 5
# Days between restocks as (perishable, non-perishable): planned values and accepted ranges.
PLANNED_INTERVAL_DAYS = (3, 14)
ACCEPTED_INTERVAL_DAYS = ((2, 3), (10, 18))


def build_demand_grid(
    stores: DataFrame,
    products: DataFrame,
    demand: DataFrame,
    default_demand: int = DEFAULT_DEMAND,
) -> DataFrame:
    """Cross join stores and products, with shelf life and ``demand_units`` (defaulted if null)."""
    grid = tiled_cross_join(
        stores.select("store_id"), products.select("product_id", "shelf_life_days")
    )
    sales = demand.select(*STORE_PRODUCT_KEYS, col("total_sold").alias("demand_units"))
    return grid.join(sales, list(STORE_PRODUCT_KEYS), "left").fillna(
        {"demand_units": default_demand}
    )


def restock_plan(
    stores: DataFrame,
    products: DataFrame,
    demand: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    cover: float | Decimal = 1,
    gaps: tuple[int, int] = PLANNED_INTERVAL_DAYS,
) -> DataFrame:
    """Plan restock frequency and quantity per store and product to stock ``cover`` times demand."""
    if min(gaps) < 1:
        raise ValueError("restocks must be at least a day apart")
    target_units = col("demand_units") * lit(Decimal(str(cover)))
    num_restocks = clip(truncating_divide(lit(horizon_days), col("gap_days")), low=1)
    quantity = clip(
        truncating_divide(target_units, col("num_restocks")), low=MIN_RESTOCK_UNITS
    )
    return (
        build_demand_grid(stores, products, demand)
        .withColumn("perishable", is_perishable(col("shelf_life_days")))
        .withColumn("gap_days", when(col("perishable"), gaps[0]).otherwise(gaps[1]))
        .withColumn("num_restocks", num_restocks.cast("int"))
        .withColumn("qty_per_restock", quantity)
        .drop("shelf_life_days")
    )


def restock_schedule(
    plan: DataFrame,
    start: date | None,
    horizon_days: int = HORIZON_DAYS,
    first_id: int = 1,
) -> DataFrame:
    """Expand a ``restock_plan`` into restock rows, from ``start`` to ``horizon_days`` after it.

    ``stock_id`` is sequential from ``first_id``, ordered by store, product and date. ID offsets
    are computed per pair, before the explode. The result is empty if ``start`` is ``None``.
    """
    start_date = date_literal(start)
    max_restocks = truncating_divide(lit(horizon_days), col("gap_days")) + 1
    pairs = plan.filter(start_date.isNotNull()).select(
        *STORE_PRODUCT_KEYS,
        "gap_days",
        "qty_per_restock",
        least("num_restocks", max_restocks).alias("due"),
    )
    stock_id = col("due_so_far") - col("due") + col("turn") + first_id
    return (
        running_totals(
            pairs.filter(col("due") > 0),
            [],
            STORE_PRODUCT_KEYS,
            {"due_so_far": col("due")},
        )
        .transform(repartition_for_parallelism, *STORE_PRODUCT_KEYS)
        .withColumn("turn", explode(sequence(lit(0), col("due") - 1)))
        .select(
            stock_id.alias("stock_id"),
            *STORE_PRODUCT_KEYS,
            add_days(start_date, col("turn") * col("gap_days")).alias("stock_in_date"),
            col("qty_per_restock").alias("quantity"),
            batch_label(stock_id).alias("batch_id"),
        )
    )


def restock_cadence(restocks: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize each pair's restock intervals and count those outside ``ACCEPTED_INTERVAL_DAYS``."""
    perishable_flags = products.select(
        "product_id", is_perishable(col("shelf_life_days")).alias("perishable")
    )
    min_interval, max_interval = (
        when(col("perishable"), perishable_days).otherwise(non_perishable_days)
        for perishable_days, non_perishable_days in zip(*ACCEPTED_INTERVAL_DAYS)
    )
    previous_date = lag("stock_in_date").over(
        Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy("stock_in_date")
    )
    return (
        restocks.filter(col("quantity") > 0)
        .select(*STORE_PRODUCT_KEYS, "stock_in_date")
        .dropna()
        .distinct()
        .withColumn("gap", datediff("stock_in_date", previous_date))
        .transform(join_summary, perishable_flags, ["product_id"])
        .groupBy(*STORE_PRODUCT_KEYS, "perishable")
        .agg(
            count("*").alias("restock_days"),
            avg("gap").alias("mean_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            count_if(col("gap") < min_interval).alias("short_gaps"),
            count_if(col("gap") > max_interval).alias("long_gaps"),
        )
    )
