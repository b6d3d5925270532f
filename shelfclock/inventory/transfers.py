"""Stock rebalancing between stores in the same city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfclock.inventory.ledger import net_movements
from shelfclock.operators.matching import match_units
from shelfclock.sources.parquet import materialize


def stock_transfer_plan(movements: DataFrame, stores: DataFrame) -> DataFrame:
    """Plan transfers from stores with a product surplus to same-city stores with a shortage.

    Matching is greedy: the largest surplus goes to the largest shortage until a side is exhausted.
    """
    store_cities = stores.filter(col("city").isNotNull()).select("store_id", "city")
    balance = (col("units_in") - col("units_out")).alias("balance")
    balances = materialize(
        net_movements(movements)
        .select("store_id", "product_id", balance)
        .join(store_cities, "store_id")
    )

    def select_imbalances(sign: int, store_alias: str) -> DataFrame:
        units = col("balance") * sign
        return balances.filter(units > 0).select(
            "city",
            "product_id",
            (-units).alias("priority"),
            "store_id",
            units.alias("units"),
            col("store_id").alias(store_alias),
        )

    surplus = select_imbalances(1, "from_store_id")
    shortage = select_imbalances(-1, "to_store_id")
    transfers = match_units(
        surplus, shortage, ["city", "product_id"], ["priority", "store_id"]
    )
    return transfers.filter(col("from_store_id").isNotNull())
