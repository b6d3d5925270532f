"""Traffic and weather conditions for orders, looked up by the store's zone.

Readings are not guaranteed to be unique per zone-hour. Joining to the raw readings counts an order
once per reading; joining to ``latest_readings`` counts it only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from shelfclock.delivery.store_hours import aggregate_by_store_hour
from shelfclock.functions.orders import has_store_and_order_time, summed_breach_counts

ZONE_HOUR_KEYS = ("zone", "order_date", "order_hour")

# Fallback values for missing readings and null fields.
DEFAULT_CONDITIONS = {"traffic_level": "medium", "weather": "Clear"}


def is_raining() -> Column:
    """Return whether ``weather`` is exactly ``Rain`` (null-safe)."""
    return col("weather").eqNullSafe("Rain")


def key_by_zone_hour(readings: DataFrame) -> DataFrame:
    """Rename the date and hour columns to the order join keys and drop rows with a null key."""
    renamed = readings.withColumnsRenamed({"date": "order_date", "hour": "order_hour"})
    return renamed.dropna(subset=ZONE_HOUR_KEYS)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings per zone, date and hour, keeping the highest ``flag_id``."""
    latest = max_by(struct("flag_id", "traffic_level", "weather"), "flag_id")
    return (
        readings.groupBy("zone", "date", "hour")
        .agg(latest.alias("latest"))
        .select("zone", "date", "hour", "latest.*")
    )


def with_conditions(
    hourly_stats: DataFrame, stores: DataFrame, readings: DataFrame
) -> DataFrame:
    """Left join store-hours to their zone and all matching readings, filling in defaults."""
    return (
        hourly_stats.join(stores.select("store_id", "zone"), "store_id", "left")
        .join(key_by_zone_hour(readings), list(ZONE_HOUR_KEYS), "left")
        .fillna(DEFAULT_CONDITIONS)
    )


def store_hour_conditions(
    orders: DataFrame, stores: DataFrame, readings: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate orders by store-hour and join the latest reading, so each order counts once."""
    return with_conditions(
        aggregate_by_store_hour(orders, *extra_aggs), stores, latest_readings(readings)
    )


def aggregate_by_zone_hour(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute breach counts per non-null zone, date and hour.

    Orders are pre-aggregated by store-hour before the join to stores.
    """
    store_zones = stores.filter(col("zone").isNotNull()).select("store_id", "zone")
    hourly_stats = aggregate_by_store_hour(
        orders.filter(has_store_and_order_time())
    ).join(store_zones, "store_id")
    return hourly_stats.groupBy(*ZONE_HOUR_KEYS).agg(*summed_breach_counts())
