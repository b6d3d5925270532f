"""Apply the change data capture (CDC) feed to the orders table.

Each update holds the full order row after a change. The update with the greatest ``changed_at``,
then ``update_id``, defines the order's current state regardless of arrival order. Any update takes
precedence over the original stored row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from shelfclock.operators.joins import union_all, filter_to_key_range
from shelfclock.schema import ORDERS, UPDATES
from shelfclock.sources.batch_tables import UpsertTable, partition_by_id_range

VERSION_COLUMNS = ("changed_at", "update_id")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order. Map-side partial aggregation keeps hot keys cheap."""
    latest = max_by(struct(updates.drop("order_id").columns), struct(*VERSION_COLUMNS))
    return (
        updates.groupBy("order_id")
        .agg(latest.alias("newest"))
        .select("order_id", "newest.*")
    )


def current_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row with the latest state of each order in either table."""
    unchanged_orders = orders.join(
        updates.select("order_id").distinct(), "order_id", "left_anti"
    )
    return unchanged_orders.unionByName(latest_updates(updates).select(orders.columns))


def get_superseding_updates(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each order's latest update if it is newer than the order's ``existing`` state.

    The existing state is included as the struct ``old``, which is null for a new order. Only the
    range of order ids spanned by the updates is read from ``existing``.
    """
    old_state = filter_to_key_range(existing, updates, "order_id").select(
        "order_id", struct(existing.drop("order_id").columns).alias("old")
    )
    return (
        latest_updates(updates)
        .join(old_state, "order_id", "left")
        .filter(_is_newer_than_existing())
    )


def _is_newer_than_existing() -> Column:
    is_newer = struct(*VERSION_COLUMNS) > struct(
        *(f"old.{name}" for name in VERSION_COLUMNS)
    )
    return col("old.update_id").isNull() | is_newer


class MergedOrders:
    """An orders table that accepts upserts from the change feed in any batching and any order.

    Each row stores the version of its source update, so a late-arriving older update cannot
    overwrite a newer one. ``origin`` records whether the row was ``kept`` from the initial load,
    ``updated`` or ``inserted``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        fields = [*ORDERS.schema, *(UPDATES.schema[name] for name in VERSION_COLUMNS)]
        schema = StructType(fields).add("origin", "string")
        self._table = UpsertTable(
            spark, folder, schema, ["order_id"], partition_by_id_range("order_id")
        )

    def fill(self, orders: DataFrame) -> None:
        """Run the initial load from the stored orders, unless the table is already initialized."""
        if self._table.next_batch() == 0:
            initial_rows = union_all(
                [self._table.read(), orders.withColumn("origin", lit("kept"))]
            )
            self._table.upsert(initial_rows, 0)

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, writing only the orders that it changes."""
        is_from_initial_load = col("old.origin") != "inserted"
        changes = get_superseding_updates(
            updates, self._table.read(near=updates)
        ).withColumn(
            "origin", when(is_from_initial_load, "updated").otherwise("inserted")
        )
        self._table.upsert(changes, self._table.next_batch())

    def read(self) -> DataFrame:
        return self._table.read().drop(*VERSION_COLUMNS)
