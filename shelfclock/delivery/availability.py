"""Rider availability at each store at the time each order was placed.

Avoids a range join between orders and riders. A running total over each rider's trips yields their
busy/free transitions, and a second one per store and shift sums them up to each order's time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    hour,
    isnull,
    lit,
    stack,
)

from shelfclock.functions.clock import seconds_to_minutes, timestamp_at, seconds_between
from shelfclock.functions.numeric import sum_or_zero
from shelfclock.functions.orders import is_breached, has_store_and_order_time
from shelfclock.operators.joins import join_summary, union_all
from shelfclock.operators.running import running_totals
from shelfclock.sources.parquet import materialize

CREW_SHIFT_HOURS = 6


def rider_availability(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Return ``crew_riders``, ``free_riders``, ``wait_minutes`` and the breach flag per order.

    Orders without a store or order time are excluded. The crew is the set of riders with an order
    from that store in the same six-hour shift. A trip marks its order's rider as busy for all
    stores from pickup (inclusive) to return (exclusive); trips without a positive duration are
    ignored. The wait is measured from placement to the order's first pickup.
    """
    valid_trips = trips.filter(col("returned_at") > col("picked_up_at"))
    valid_orders = orders.filter(has_store_and_order_time()).withColumn(
        "shift", _shift_start("order_time")
    )
    crews = materialize(
        valid_orders.select("store_id", "shift", "rider_id").dropna().distinct()
    )
    status_changes = _changes(valid_trips.join(orders, "order_id"), crews).join(
        crews, ["rider_id", "shift"]
    )
    order_events = valid_orders.select(
        "store_id", "shift", col("order_time").alias("time"), "order_id"
    )
    store_timeline = (
        union_all([status_changes, order_events])
        .groupBy("store_id", "shift", "time")
        .agg(
            count_if("starts_shift").alias("joined"),
            F.sum("busier").alias("busier"),
            count("order_id").alias("orders"),
        )
    )
    delta_cols = {"crew_riders": col("joined"), "busy_riders": col("busier")}
    crew_counts = (
        running_totals(store_timeline, ["store_id", "shift"], ["time"], delta_cols)
        .filter(col("orders") > 0)
        .select("store_id", col("time").alias("order_time"), *delta_cols)
    )
    first_pickups = valid_trips.groupBy("order_id").agg(
        F.min("picked_up_at").alias("pick_up")
    )
    orders_with_pickup = valid_orders.join(first_pickups, "order_id", "left")
    return join_summary(
        orders_with_pickup, crew_counts, ["store_id", "order_time"]
    ).select(
        "order_id",
        "store_id",
        "crew_riders",
        (col("crew_riders") - col("busy_riders")).alias("free_riders"),
        seconds_to_minutes(seconds_between(col("order_time"), col("pick_up"))).alias(
            "wait_minutes"
        ),
        is_breached().alias("breached"),
    )


def _changes(trips: DataFrame, crews: DataFrame) -> DataFrame:
    """Return each rider's busy status at the start of their shifts, plus every status change."""
    trip_endpoints = stack(lit(2), "picked_up_at", lit(1), "returned_at", lit(-1))
    trip_events = trips.dropna(subset="rider_id").select(
        "rider_id", trip_endpoints.alias("time", "step")
    )
    rider_timeline = (
        union_all([trip_events, crews.select("rider_id", col("shift").alias("time"))])
        .groupBy("rider_id", "time")
        .agg(
            sum_or_zero("step").alias("step"),
            bool_or(isnull("step")).alias("starts_shift"),
        )
    )
    is_busy = col("trips") > 0
    was_busy = col("trips") > col("step")
    busy_delta = is_busy.cast("int") - (was_busy & ~col("starts_shift")).cast("int")
    return (
        running_totals(rider_timeline, ["rider_id"], ["time"], {"trips": col("step")})
        .withColumns({"busier": busy_delta, "shift": _shift_start("time")})
        .filter(col("starts_shift") | (col("busier") != 0))
    )


def _shift_start(time_col: str) -> Column:
    return timestamp_at(
        col(time_col).cast("date"), hour(time_col) - hour(time_col) % CREW_SHIFT_HOURS
    )
