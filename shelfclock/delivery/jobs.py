"""Entry points for the delivery jobs, which read their input tables from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfclock.delivery import (
    availability,
    breach_rates,
    congestion,
    customers,
    estimates,
    network,
    promises,
    riders,
    store_hours,
)
from shelfclock.delivery.estimates import DEFAULT_FORMULA, DelayFormula
from shelfclock.functions.orders import is_breached
from shelfclock.operators.sampling import DEFAULT_SEED, stratified_sample
from shelfclock.sources.dataset import Dataset
from shelfclock.sources.parquet import resolve_output_folder, write_table


def breach_rate_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by breach rate (the share of late orders)."""
    return breach_rates.breach_rate_by_store(Dataset(spark, data_dir).orders)


def breach_rate_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare breach rates across traffic levels."""
    data = Dataset(spark, data_dir)
    return breach_rates.breach_rate_by_traffic(data.orders, data.stores, data.readings)


def breach_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare breach rates across weather conditions."""
    data = Dataset(spark, data_dir)
    return breach_rates.breach_rate_by_condition(
        data.orders, data.stores, data.readings, "weather"
    )


def breach_rate_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare breach rates across hourly store load buckets."""
    return breach_rates.breach_rate_by_load(Dataset(spark, data_dir).orders)


def breach_rate_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order volume and breach rates across dayparts, split by weekday and weekend."""
    return breach_rates.breach_rate_by_day_part(Dataset(spark, data_dir).orders)


def breach_rate_by_rider_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare breach rates between new and experienced riders."""
    data = Dataset(spark, data_dir)
    return riders.breach_rate_by_rider_tenure(data.orders, data.riders)


def breach_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily and rolling 7-day breach rates."""
    return breach_rates.breach_trend_daily(Dataset(spark, data_dir).orders)


def breach_factor_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of breach rates over traffic, rain and load to separate their effects."""
    data = Dataset(spark, data_dir)
    return breach_rates.breach_factor_cube(data.orders, data.stores, data.readings)


def traffic_adjusted_store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by breaches, adjusted for traffic and rain."""
    data = Dataset(spark, data_dir)
    return breach_rates.traffic_adjusted_store_ranking(
        data.orders, data.stores, data.readings
    )


def store_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's orders and breaches per clock hour, and assign a load bucket."""
    return store_hours.store_hour_load(Dataset(spark, data_dir).orders)


def open_orders_at_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the store's backlog at the time each order was placed."""
    return congestion.open_orders_at_placement(Dataset(spark, data_dir).orders)


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which most of a store's orders were late."""
    return congestion.breach_episodes(Dataset(spark, data_dir).orders)


def enrich_orders(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write ``order_features``: every order with its zone, store load, traffic and weather."""
    data = Dataset(spark, data_dir)
    features = estimates.enrich_orders(data.orders, data.stores, data.readings).select(
        "order_id",
        "flag_id",
        "store_id",
        "zone",
        "order_date",
        "order_hour",
        "concurrent_orders",
        "traffic_level",
        "weather",
    )
    return write_table(
        features, f"{resolve_output_folder(spark, destination)}/order_features"
    )


def expected_delivery(
    spark: SparkSession,
    data_dir: str,
    store_effects: DataFrame | None = None,
    formula: DelayFormula = DEFAULT_FORMULA,
) -> DataFrame:
    """Estimate each order's delivery time, with the delay attributed to traffic, rain and load."""
    data = Dataset(spark, data_dir)
    enriched_orders = estimates.enrich_orders(data.orders, data.stores, data.readings)
    return estimates.expected_delivery(enriched_orders, store_effects, formula).select(
        "order_id",
        "flag_id",
        "traffic_minutes",
        "rain_minutes",
        col("load_minutes").cast("decimal(20,1)"),
        "expected_minutes",
        "expected_delivery_time",
    )


def store_delay_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the per-store effect in the delay formula and report the error before and after."""
    data = Dataset(spark, data_dir)
    return estimates.store_delay_calibration(data.orders, data.stores, data.readings)


def dynamic_promise_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a delivery promise per store and traffic level that 90% of orders would meet."""
    data = Dataset(spark, data_dir)
    return promises.dynamic_promise_windows(data.orders, data.stores, data.readings)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery minutes per store and overall."""
    return promises.approx_delivery_percentiles(Dataset(spark, data_dir).orders)


def peak_hour_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three hours of the day in which each store most needs additional riders."""
    data = Dataset(spark, data_dir)
    return riders.peak_hour_staffing(data.orders, data.stores, data.readings)


def rider_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider's workload, breach rate and delivery time against their stores' times."""
    data = Dataset(spark, data_dir)
    return riders.rider_efficiency(data.riders, data.orders)


def rider_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of free riders when each order was placed, and its pickup wait time."""
    data = Dataset(spark, data_dir)
    return availability.rider_availability(data.orders, data.trips)


def repeat_breach_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with three or more consecutive late orders, for support to contact."""
    data = Dataset(spark, data_dir)
    return customers.repeat_breach_customers(data.orders, data.customers)


def approx_breached_customers(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write ``customer_sketches`` and use them to estimate distinct customers with late orders."""
    sketches = customers.daily_customer_sketches(Dataset(spark, data_dir).orders)
    saved_sketches = write_table(
        sketches, f"{resolve_output_folder(spark, destination)}/customer_sketches"
    )
    return customers.estimate_distinct_customers(saved_sketches)


def stratified_order_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample orders for auditing, stratified by store and breach status, with sampling weights."""
    orders = Dataset(spark, data_dir).orders.withColumn("breached", is_breached())
    return stratified_sample(
        orders, ["store_id", "breached"], "order_id", size, seed
    ).select(
        "store_id",
        "breached",
        "pick_no",
        "order_id",
        col("stratum_rows").alias("stratum_orders"),
        "sample_weight",
    )


def city_store_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stores and zones in each city."""
    return network.city_store_lists(Dataset(spark, data_dir).stores)


def store_rider_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the riders assigned to each store."""
    data = Dataset(spark, data_dir)
    return network.store_rider_lists(data.riders, data.stores)
