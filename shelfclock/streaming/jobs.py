"""Streaming jobs over a folder of tables.

Each job processes the files that have arrived since its last run with the same ``destination``,
then stops and returns its result. To run one continuously, use ``start`` on its class.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfclock.schema import CSV_LINES, ITEMS, ORDERS, READINGS, RESTOCKS, UPDATES
from shelfclock.sources.dataset import Dataset
from shelfclock.sources.parquet import resolve_output_folder
from shelfclock.streaming.alerts import LoadAlerts, OverdueAlerts
from shelfclock.streaming.archive import UpdateArchive
from shelfclock.streaming.breach_rates import StoreBreachRates, TrafficBreachRates
from shelfclock.streaming.intake import CsvFileIngestion, CsvIngestion
from shelfclock.streaming.shifts import RiderShifts
from shelfclock.streaming.stock import StockBalance


def stream_csv_intake(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stage or quarantine each incoming CSV line and return per-file ingestion counts."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, destination)
    if dataset.has(CSV_LINES):
        return CsvIngestion(spark, f"{folder}/csv_intake").catch_up(
            dataset.stream(CSV_LINES)
        )
    ingestion = CsvFileIngestion(spark, f"{folder}/csv_file_intake", data_dir)
    return ingestion.catch_up(ingestion.arrivals())


def stream_update_archive(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Deduplicate and archive order feed messages, with their arrival lag in seconds."""
    archive = UpdateArchive(
        spark, f"{resolve_output_folder(spark, destination)}/update_archive"
    )
    messages = archive.catch_up(Dataset(spark, data_dir).stream(UPDATES))
    return messages.select(
        "update_id", "order_id", "changed_at", "received_at", "lag_seconds"
    )


def stream_breach_rate_by_store(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain a ranking of stores by breach rate as orders are placed, delivered and corrected."""
    rates = StoreBreachRates(
        spark, f"{resolve_output_folder(spark, destination)}/store_breach_rates"
    )
    return rates.catch_up(Dataset(spark, data_dir).stream(UPDATES))


def stream_breach_rate_by_traffic(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain daily breach rates per traffic level, whether orders or readings arrive first."""
    dataset = Dataset(spark, data_dir)
    folder = f"{resolve_output_folder(spark, destination)}/traffic_breach_rates"
    rates = TrafficBreachRates(spark, folder, dataset.stores)
    return rates.catch_up(dataset.stream(ORDERS), dataset.stream(READINGS))


def stream_load_alerts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain a table of one-hour sliding windows in which a store received at least 13 orders."""
    alerts = LoadAlerts(
        spark, f"{resolve_output_folder(spark, destination)}/load_alerts"
    )
    return alerts.catch_up(Dataset(spark, data_dir).stream(UPDATES))


def stream_overdue_alerts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain a table of orders whose delivery was not confirmed by the promised time."""
    alerts = OverdueAlerts(
        spark, f"{resolve_output_folder(spark, destination)}/overdue_alerts"
    )
    return alerts.catch_up(Dataset(spark, data_dir).stream(UPDATES))


def stream_stock_balance(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain the units stocked, sold and remaining per store and product."""
    dataset = Dataset(spark, data_dir)
    balance = StockBalance(
        spark,
        f"{resolve_output_folder(spark, destination)}/stock_balance",
        dataset.orders,
    )
    return balance.catch_up(dataset.stream(RESTOCKS), dataset.stream(ITEMS))


def stream_rider_shifts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain a table of rider shifts derived from their orders."""
    shifts = RiderShifts(
        spark, f"{resolve_output_folder(spark, destination)}/rider_shifts"
    )
    return shifts.catch_up(Dataset(spark, data_dir).stream(ORDERS))
