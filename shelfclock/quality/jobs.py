"""Data quality jobs that run on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfclock.quality import audits, constraints, csv_checks, profile, readings
from shelfclock.schema import ORDERS, RESTOCKS
from shelfclock.sources.csv_files import csv_source
from shelfclock.sources.dataset import Dataset
from shelfclock.sources.parquet import resolve_output_folder, write_table


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty and duplicate primary keys in the staged CSV files."""
    return csv_checks.check_primary_keys(csv_source(spark, data_dir))


def check_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields in the staged CSV files that are invalid for their column."""
    return csv_checks.check_field_values(csv_source(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values, with supporting field counts."""
    return csv_checks.infer_csv_types(csv_source(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that reference a missing parent row."""
    return constraints.check_foreign_keys(Dataset(spark, data_dir).stored_tables())


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that violate a length, range or allowed-value constraint."""
    return constraints.check_value_limits(Dataset(spark, data_dir).stored_tables())


def constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared constraint."""
    return constraints.summarize_constraints(Dataset(spark, data_dir).stored_tables())


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the stored tables: row, null and distinct counts."""
    return profile.table_profile(Dataset(spark, data_dir).stored_tables())


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders and restocks recorded under different primary keys."""
    dataset = Dataset(spark, data_dir)
    return audits.find_duplicate_records(
        {ORDERS: dataset.orders, RESTOCKS: dataset.restocks}
    )


def order_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with inconsistent timestamps, store or rider, or with no line items."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_order_consistency(
        dataset.orders, dataset.stores, dataset.riders, dataset.items
    )


def duplicate_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone-hours with duplicate readings and how much they inflate the traffic report."""
    dataset = Dataset(spark, data_dir)
    return readings.find_duplicate_readings(
        dataset.readings, dataset.stores, dataset.orders
    )


def conditions_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the traffic and weather feed and count the orders placed during them."""
    dataset = Dataset(spark, data_dir)
    return readings.find_reading_gaps(dataset.readings, dataset.stores, dataset.orders)


def conditions_repair(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write ``hourly_conditions``, which orders can join to without row loss or duplication."""
    dataset = Dataset(spark, data_dir)
    repaired_df = readings.repair_readings(dataset.readings, dataset.stores)
    return write_table(
        repaired_df, f"{resolve_output_folder(spark, destination)}/hourly_conditions"
    )
