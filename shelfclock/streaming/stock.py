"""Streaming inventory balance of units stocked and sold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfclock.inventory.balance import STORE_PRODUCT_KEYS, demand, aggregate_supply
from shelfclock.operators.joins import union_all, filter_to_key_range
from shelfclock.sources.batch_tables import UpsertTable, partition_by_id_range
from shelfclock.streaming.live import StreamingResult

STORES_PER_PARTITION = 64


class StockBalance(StreamingResult):
    """Totals per store and product, from restock and order item streams and static orders."""

    def __init__(self, spark: SparkSession, folder: str, orders: DataFrame):
        super().__init__(spark, folder)
        self._orders = orders
        self._balances = UpsertTable(
            spark,
            f"{folder}/balances",
            "store_id bigint, product_id bigint, total_stocked bigint, total_sold bigint, "
            "balance bigint",
            STORE_PRODUCT_KEYS,
            partition_by_id_range("store_id", STORES_PER_PARTITION),
        )

    def plan(self, restocks: DataFrame, items: DataFrame) -> DataFrame:
        return union_all(
            [
                restocks.select(*STORE_PRODUCT_KEYS, "quantity"),
                items.select("order_id", "product_id", "quantity"),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.hold(batch_df)
        # A stream-static join would shuffle the whole orders table for every micro-batch.
        orders = filter_to_key_range(self._orders, batch_df, "order_id")
        # Only restock rows have a store_id, and only order item rows have an order_id.
        deltas = [
            aggregate_supply(batch_df.dropna(subset=STORE_PRODUCT_KEYS)),
            demand(batch_df.drop("store_id"), orders),
        ]
        totals = self._balances.plus(self.hold(union_all(deltas), "moved"), batch_id)
        balance = col("total_stocked") - col("total_sold")
        self._balances.upsert(totals.withColumn("balance", balance), batch_id)

    def read(self) -> DataFrame:
        return self._balances.read()
