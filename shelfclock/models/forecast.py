"""Forecast demand per store and product over a two-week horizon."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from shelfclock.functions.clock import date_literal
from shelfclock.functions.numeric import sum_or_zero
from shelfclock.functions.orders import order_date
from shelfclock.inventory.balance import STORE_PRODUCT_KEYS, get_sales_lines
from shelfclock.operators.joins import join_summary
from shelfclock.sources.parquet import materialize

FORECAST_DAYS = 14
# Prior strengths to try: units sold at which a store's mix and the network's get equal weight.
PRIOR_CANDIDATES = (10, 30, 100, 300, 1000, 3000, 10_000, 100_000)


def forecast_demand(
    items: DataFrame, orders: DataFrame, start: date | None, days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast demand for ``days`` days from ``start``, using only sales before ``start``.

    Returns one row per store-product pair with prior sales. Recent sales of a single pair are too
    sparse to be reliable, so the store's recent total volume is allocated by its long-run product
    mix. That mix is shrunk toward the network-wide mix, with the prior strength chosen by
    backtesting on the previous ``days`` days. ``previous_units`` is the pair's sales in that
    period, and ``actual_units`` is its recorded sales in the forecast period.
    """
    day_offset = datediff(order_date(), date_literal(start))

    def sum_units(in_period: Column) -> Column:
        return sum_or_zero(when(in_period, col("quantity")))

    sales = materialize(
        get_sales_lines(items.filter(col("quantity") > 0), orders)
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(
            sum_units(day_offset < 0).alias("units"),
            sum_units(day_offset.between(-2 * days, -days - 1)).alias("earlier_units"),
            sum_units(day_offset.between(-days, -1)).alias("previous_units"),
            sum_units(day_offset.between(0, days - 1)).alias("actual_units"),
        )
        .filter(col("units") > 0)
    )
    forecast = _forecast_units(_select_best_prior(sales)).alias("forecast_units")
    sales_with_totals = _with_totals(sales, "previous_units")
    return sales_with_totals.select(
        *STORE_PRODUCT_KEYS, "previous_units", "actual_units", forecast
    )


def _select_best_prior(sales: DataFrame) -> int:
    """Return the prior with the lowest absolute error when backtested on ``previous_units``."""
    train_df = sales.withColumn("units", col("units") - col("previous_units"))
    errors = (
        F.abs(_forecast_units(prior) - col("previous_units"))
        for prior in PRIOR_CANDIDATES
    )
    total_errors = _with_totals(train_df.filter(col("units") > 0), "earlier_units").agg(
        *(sum_or_zero(error.cast("decimal(28,4)")) for error in errors)
    )
    return min(zip(total_errors.first(), PRIOR_CANDIDATES))[1]


def _with_totals(sales: DataFrame, volume_col: str) -> DataFrame:
    store_totals = sales.groupBy("store_id").agg(
        F.sum("units").alias("store_units"), F.sum(volume_col).alias("store_volume")
    )
    product_totals = sales.groupBy("product_id").agg(
        F.sum("units").alias("product_units")
    )
    network_share = col("product_units") / sales.agg(F.sum("units")).scalar()
    product_totals = product_totals.withColumn("network_share", network_share)
    return join_summary(
        join_summary(sales, store_totals, ["store_id"]), product_totals, ["product_id"]
    )


def _forecast_units(prior: int) -> Column:
    share = (col("units") + prior * col("network_share")) / (col("store_units") + prior)
    return col("store_volume") * share
