"""Inventory jobs that read their input tables from a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add

from shelfclock.functions.orders import order_date
from shelfclock.inventory import (
    balance,
    baskets,
    batches,
    ledger,
    mismatch,
    popularity,
    restocking,
    transfers,
)
from shelfclock.inventory.mismatch import TOP_PAIRS
from shelfclock.operators.joins import union_all
from shelfclock.operators.sampling import DEFAULT_SEED
from shelfclock.sources.csv_files import read_csv, write_csv
from shelfclock.sources.dataset import Dataset
from shelfclock.sources.parquet import resolve_output_folder


def _load_stock_balance(data: Dataset) -> DataFrame:
    return balance.stock_balance(data.restocks, data.items, data.orders)


def _load_stock_movements(data: Dataset) -> DataFrame:
    return ledger.movements(data.restocks, data.items, data.orders)


def top_overstocked(
    spark: SparkSession, data_dir: str, k: int = TOP_PAIRS
) -> DataFrame:
    """List the store-product pairs with the largest share of unsold stock."""
    data = Dataset(spark, data_dir)
    return mismatch.top_overstocked(_load_stock_balance(data), data.products, k)


def top_understocked(
    spark: SparkSession, data_dir: str, k: int = TOP_PAIRS
) -> DataFrame:
    """List the store-product pairs whose sales most exceed their stock."""
    data = Dataset(spark, data_dir)
    return mismatch.top_understocked(_load_stock_balance(data), data.products, k)


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stocked store-product pair as overstocked, understocked or matched."""
    return balance.stock_status(_load_stock_balance(Dataset(spark, data_dir)))


def mismatch_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overstocked, understocked and matched pairs in each product category."""
    status = stock_status(spark, data_dir)
    return mismatch.mismatch_by_category(status, Dataset(spark, data_dir).products)


def inconsistent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are overstocked in some stores and understocked in others."""
    return mismatch.inconsistent_products(stock_status(spark, data_dir))


def mismatch_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up surplus and shortage costs by store, city and the whole network."""
    data = Dataset(spark, data_dir)
    return mismatch.mismatch_cost_rollup(
        _load_stock_balance(data), data.products, data.stores
    )


def sold_never_stocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-product pairs that have sales but no restocks."""
    data = Dataset(spark, data_dir)
    return mismatch.sold_never_stocked(data.restocks, data.items, data.orders)


def daily_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units in, units out and running balance per store and product."""
    return ledger.daily_stock_balance(_load_stock_movements(Dataset(spark, data_dir)))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a product's balance at a store was negative."""
    return ledger.stockout_spells(daily_stock_balance(spark, data_dir))


def store_capacity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily capacity utilization."""
    data = Dataset(spark, data_dir)
    daily_balances = daily_stock_balance(spark, data_dir)
    source_rows = union_all([data.restocks, data.items])
    return ledger.store_capacity_use(daily_balances, data.stores, sized_by=source_rows)


def batch_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each order line to the restock batches that supplied it, for recalls."""
    data = Dataset(spark, data_dir)
    return batches.batch_trace(data.restocks, data.items, data.orders)


def batch_expiry_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each restock into units sold before expiry, units expired and units remaining."""
    data = Dataset(spark, data_dir)
    return batches.batch_expiry_waste(
        data.restocks, data.items, data.orders, data.products
    )


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose transfers of surplus stock to stores with a shortage in the same city."""
    data = Dataset(spark, data_dir)
    return transfers.stock_transfer_plan(_load_stock_movements(data), data.stores)


def restock_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the intervals between restocks and count those that are too short or too long."""
    data = Dataset(spark, data_dir)
    return restocking.restock_cadence(data.restocks, data.products)


def restock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan restock frequency and quantity over 90 days from each store-product pair's demand."""
    data = Dataset(spark, data_dir)
    demand = balance.demand(data.items, data.orders)
    return restocking.restock_plan(data.stores, data.products, demand)


def restock_schedule(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write planned restocks to ``restock_schedule`` as CSV, from the day after the last order."""
    start_date = (
        Dataset(spark, data_dir).orders.agg(date_add(F.max(order_date()), 1)).first()[0]
    )
    schedule = restocking.restock_schedule(restock_plan(spark, data_dir), start_date)
    path = f"{resolve_output_folder(spark, destination)}/restock_schedule"
    write_csv(schedule, path)
    return read_csv(spark, path, schedule.schema)


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-product pairs that account for at least 0.05% of all order lines."""
    data = Dataset(spark, data_dir)
    heavy_hitters = popularity.find_heavy_hitter_pairs(data.items, data.orders)
    return heavy_hitters.withColumnRenamed("lines", "estimated_lines")


def weighted_product_sample(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    category_weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Sample products for each store's daily shelf checks, weighted by order line count.

    If ``category_weights`` is given, products are weighted by category instead.
    """
    data = Dataset(spark, data_dir)
    if category_weights:
        weights = popularity.weights_by_category(data.products, category_weights)
    else:
        weights = popularity.weights_by_sales(data.products, data.items)
    return popularity.shelf_check_sample(data.orders, weights, seed=seed)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four products that are frequently ordered together."""
    return baskets.frequent_baskets(Dataset(spark, data_dir).items)
