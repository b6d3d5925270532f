"""Order feature table and delivery time estimates based on an additive delay formula."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from shelfclock.delivery.conditions import (
    DEFAULT_CONDITIONS,
    is_raining,
    store_hour_conditions,
    with_conditions,
)
from shelfclock.delivery.store_hours import (
    STORE_HOUR_KEYS,
    join_store_hours,
    aggregate_by_store_hour,
)
from shelfclock.functions.clock import add_minutes, seconds_to_minutes
from shelfclock.functions.labels import map_values
from shelfclock.functions.numeric import clip
from shelfclock.functions.orders import (
    delivery_minutes,
    has_store_and_order_time,
    has_valid_duration,
    timing_totals,
)
from shelfclock.operators.joins import join_summary

Minutes = int | float | Decimal


@dataclass(frozen=True)
class DelayFormula:
    """Minutes that each factor adds to a delivery. Use ``int`` or ``Decimal`` for exact sums."""

    base_minutes: Minutes = 7
    traffic_minutes: Mapping[str, Minutes] = field(
        default_factory=lambda: {"low": 0, "medium": 3, "high": 9}
    )
    rain_minutes: Minutes = 4
    free_orders: int = 15
    minutes_per_extra_order: Minutes = Decimal("0.4")
    min_minutes: Minutes = 2
    store_effect_range: tuple[Minutes, Minutes] = (-5, 8)

    def extra_orders(self, load: Column) -> Column:
        """Return the number of hourly orders above a store's no-delay capacity, ``free_orders``."""
        return clip(load - self.free_orders, low=0)

    def components(self) -> dict[str, Column]:
        """Return the delay expression per factor. Requires traffic, weather and load columns."""
        extra_orders = self.extra_orders(col("concurrent_orders"))
        return {
            "traffic_minutes": map_values(col("traffic_level"), self.traffic_minutes),
            "rain_minutes": when(is_raining(), self.rain_minutes).otherwise(0),
            "load_minutes": extra_orders * lit(self.minutes_per_extra_order),
        }

    def minutes(self, store_effect: Column) -> Column:
        """Return the total estimate, or null if the load is null or the traffic level unmapped."""
        total = sum(self.components().values(), lit(self.base_minutes) + store_effect)
        return clip(total, low=self.min_minutes)


DEFAULT_FORMULA = DelayFormula()


def enrich_orders(
    orders: DataFrame, stores: DataFrame, readings: DataFrame
) -> DataFrame:
    """Enrich each order with its zone, hourly store load, traffic and weather.

    All orders are kept, and an order whose hour has multiple readings appears once per ``flag_id``.
    Lookups run at store-hour grain, so the orders themselves go through only one join.
    """
    hourly_load = aggregate_by_store_hour(orders).select(
        *STORE_HOUR_KEYS, "concurrent_orders"
    )
    return join_store_hours(orders, with_conditions(hourly_load, stores, readings))


def expected_delivery(
    enriched_orders: DataFrame,
    store_effects: DataFrame | None = None,
    formula: DelayFormula = DEFAULT_FORMULA,
) -> DataFrame:
    """Add the delay components, ``expected_minutes`` (one decimal) and ``expected_delivery_time``.

    ``store_effects`` holds one ``store_id`` and ``store_effect`` row for each store that needs an
    adjustment, such as the output of ``store_delay_calibration``. Other stores default to 0.
    """
    if store_effects is None:
        orders_with_effect = enriched_orders.withColumn("store_effect", lit(0))
    else:
        effects = store_effects.select("store_id", "store_effect")
        orders_with_effect = join_summary(
            enriched_orders, effects, ["store_id"], "left"
        ).fillna({"store_effect": 0})
    expected_minutes = formula.minutes(col("store_effect")).cast("decimal(20,1)")
    return (
        orders_with_effect.withColumns(formula.components())
        .withColumn("expected_minutes", expected_minutes)
        .withColumn(
            "expected_delivery_time",
            add_minutes(col("order_time"), col("expected_minutes")),
        )
    )


def store_delay_calibration(
    orders: DataFrame,
    stores: DataFrame,
    readings: DataFrame,
    formula: DelayFormula = DEFAULT_FORMULA,
) -> DataFrame:
    """Fit each store's effect as its clipped mean residual against the formula.

    Also reports the mean absolute error before and after applying the effect.
    """
    orders = orders.filter(has_store_and_order_time())
    traffic_level = col("traffic_level")
    known_level = when(traffic_level.isin(*formula.traffic_minutes), traffic_level)
    hourly_stats = (
        store_hour_conditions(orders, stores, readings, *timing_totals())
        .filter(col("timed_orders") > 0)
        .withColumn(
            "traffic_level", known_level.otherwise(DEFAULT_CONDITIONS["traffic_level"])
        )
        .withColumn("before", formula.minutes(lit(0)).cast("double"))
    )

    store_window = Window.partitionBy("store_id")
    hourly_residual = seconds_to_minutes(col("timed_seconds")) - col(
        "timed_orders"
    ) * col("before")
    mean_residual = F.sum(hourly_residual).over(store_window) / F.sum(
        "timed_orders"
    ).over(store_window)
    estimates = hourly_stats.withColumn(
        "store_effect", clip(mean_residual, *formula.store_effect_range)
    )
    estimates = estimates.select(
        *STORE_HOUR_KEYS,
        "store_effect",
        "before",
        formula.minutes(col("store_effect")).alias("after")
    )

    return (
        join_store_hours(orders.filter(has_valid_duration()), estimates)
        .groupBy("store_id")
        .agg(
            count("*").alias("timed_orders"),
            F.max("store_effect").alias("store_effect"),
            avg(F.abs(delivery_minutes() - col("before"))).alias("error_before"),
            avg(F.abs(delivery_minutes() - col("after"))).alias("error_after"),
        )
    )
