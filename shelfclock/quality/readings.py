"""Check and repair the traffic and weather feed, which should have one reading per zone-hour."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from shelfclock.delivery.conditions import (
    DEFAULT_CONDITIONS,
    ZONE_HOUR_KEYS,
    key_by_zone_hour,
    latest_readings,
    aggregate_by_zone_hour,
)
from shelfclock.functions.clock import (
    HOURS_PER_DAY,
    timestamp_at,
    date_literal,
    to_epoch_hour,
    from_epoch_hour,
)
from shelfclock.operators.grids import expand_hourly
from shelfclock.operators.joins import union_all
from shelfclock.operators.running import cumulative_window


def get_store_zones(stores_df: DataFrame) -> DataFrame:
    """Return the distinct zones that have a store."""
    return stores_df.select("zone").dropna().distinct()


def get_feed_date_range(readings_df: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest reading dates."""
    return tuple(readings_df.agg(F.min("date"), F.max("date")).first())


def find_duplicate_readings(
    readings_df: DataFrame, stores_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return zone-hours with duplicate readings, flagging conflicts and counting join fan-out."""
    has_conflict = lit(False)
    for name in DEFAULT_CONDITIONS:
        is_partly_null = count(name).between(1, count("*") - 1)
        has_conflict |= is_partly_null | ~F.min(name).eqNullSafe(F.max(name))
    orders_affected = zeroifnull("total_orders")
    return (
        key_by_zone_hour(readings_df)
        .groupBy(*ZONE_HOUR_KEYS)
        .agg(
            count("*").alias("readings"),
            F.max("flag_id").alias("latest_flag_id"),
            has_conflict.alias("conflicting"),
        )
        .filter(col("readings") > 1)
        .join(
            aggregate_by_zone_hour(orders_df, stores_df), list(ZONE_HOUR_KEYS), "left"
        )
        .select(
            "zone",
            col("order_date").alias("flag_date"),
            col("order_hour").alias("flag_hour"),
            "readings",
            "latest_flag_id",
            "conflicting",
            orders_affected.alias("orders_affected"),
            (orders_affected * (col("readings") - 1)).alias("extra_counts"),
        )
    )


def find_reading_gaps(
    readings_df: DataFrame, stores_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return each store zone's gaps in hourly readings, with the number of orders affected.

    Gaps are computed between consecutive covered hours, which avoids building a full hourly grid.
    Each zone gets a sentinel covered hour just before and just after the feed's date range, so
    leading and trailing gaps are detected too.
    """
    start_date, end_date = map(date_literal, get_feed_date_range(readings_df))
    start_sentinel = to_epoch_hour(start_date, lit(-1))
    end_sentinel = to_epoch_hour(end_date, lit(HOURS_PER_DAY))
    epoch_hour = to_epoch_hour(col("order_date"), col("order_hour")).alias("hour")
    zones_df = get_store_zones(stores_df)
    covered_df = key_by_zone_hour(readings_df).filter(
        col("order_hour").between(0, HOURS_PER_DAY - 1)
    )
    sentinels_df = zones_df.select(
        "zone", explode(array(start_sentinel, end_sentinel)).alias("hour")
    )
    order_counts_df = aggregate_by_zone_hour(orders_df, stores_df).select(
        "zone", epoch_hour, col("total_orders").alias("orders")
    )
    hourly_df = (
        union_all(
            [covered_df.select("zone", epoch_hour), sentinels_df, order_counts_df]
        )
        .groupBy("zone", "hour")
        .agg(
            F.sum("orders").alias("orders"), bool_or(isnull("orders")).alias("covered")
        )
    )

    zone_window = Window.partitionBy("zone").orderBy("hour")
    uncovered_orders = F.sum(when(col("covered"), 0).otherwise(col("orders")))
    previous_hour = lag("hour").over(zone_window)
    return (
        hourly_df.withColumn(
            "missed", uncovered_orders.over(cumulative_window(["zone"], "hour"))
        )
        .filter("covered")
        .select(
            "zone",
            from_epoch_hour(previous_hour + 1).alias("gap_start"),
            from_epoch_hour(col("hour")).alias("gap_end"),
            (col("hour") - previous_hour - 1).alias("missing_hours"),
            (col("missed") - lag("missed").over(zone_window)).alias("orders_affected"),
        )
        .filter(col("missing_hours") > 0)
        .join(zones_df, "zone", "left_semi")
    )


def repair_readings(readings_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return exactly one row per store zone and feed hour, using the latest reading or defaults."""
    return (
        expand_hourly(get_store_zones(stores_df), *get_feed_date_range(readings_df))
        .join(latest_readings(readings_df), ["zone", "date", "hour"], "left")
        .select(
            "zone",
            timestamp_at(col("date"), col("hour")).alias("hour_start"),
            "flag_id",
            "traffic_level",
            "weather",
            (col("traffic_level").isNull() | col("weather").isNull()).alias(
                "defaulted"
            ),
        )
        .fillna(DEFAULT_CONDITIONS)
    )
