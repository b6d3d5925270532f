"""Models that predict delivery time and breach probability at checkout.

Both are trained on exact counts and sums, so results do not depend on how the input is
partitioned. Each model is saved to a folder and scores using only joins and column expressions.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    percentile,
    rint,
    sequence,
    zeroifnull,
)

from shelfclock.delivery.conditions import latest_readings, with_conditions
from shelfclock.delivery.store_hours import STORE_HOUR_KEYS, with_order_hour
from shelfclock.functions.clock import (
    HOURS_PER_DAY,
    seconds_to_minutes,
    to_epoch_hour,
    seconds_between,
)
from shelfclock.functions.numeric import clip
from shelfclock.functions.orders import (
    delivery_minutes,
    delivery_seconds,
    is_breached,
    has_store_and_order_time,
    has_valid_duration,
)
from shelfclock.models.regression import (
    traffic_weather_features,
    fit_store_fixed_effects,
)
from shelfclock.operators.joins import join_summary
from shelfclock.session import create_literal_df
from shelfclock.sources.parquet import materialize, read_tables, write_table

ORDER_TIME_COLUMNS = ("order_time", "promised_delivery_time", "actual_delivery_time")

# Lower bound on the predicted delivery time.
MIN_MINUTES = 2.0
# Huber loss threshold: residuals above this are penalised linearly rather than quadratically.
HUBER_DELTA_MINUTES = 4.0
IRLS_ITERATIONS = 3
# Default prediction when the training data contains no valid deliveries.
FALLBACK_MINUTES = 10.0
# Shrinkage prior: a store with this many orders is shrunk halfway toward the global mean.
STORE_PRIOR_ORDERS = 5
# Quantiles of the training load used as knots for the piecewise linear load effect.
LOAD_QUANTILES = (0.0, 0.5, 0.8, 0.95)
# Bin width in minutes for the risk curve, which is fitted to one point per non-empty bin.
OVERRUN_STEP = 0.25

_LOAD_TERM_PREFIX = "load_over_"
_COEFFICIENTS_SCHEMA = "term string, coefficient double"
_STORE_EFFECTS_SCHEMA = "store_id bigint, store_effect double"


def build_checkout_features(
    orders: DataFrame, stores: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return one row per order with its hourly conditions and its store's ``recent_orders``.

    ``recent_orders`` covers the 60 clock minutes before the order's own minute, which avoids
    leaking data unavailable at checkout. Orders are pre-aggregated per minute, then summed over a
    window partitioned by store and day.
    """
    minute_keys = [*STORE_HOUR_KEYS, "order_minute"]
    orders = with_order_hour(orders).withColumn("order_minute", F.minute("order_time"))
    # Copy each day's last hour into the next day's partition so the lookback can cross midnight.
    days_ahead = sequence(
        lit(0), col("order_hour").eqNullSafe(HOURS_PER_DAY - 1).cast("int")
    )
    minute = to_epoch_hour(col("order_date"), col("order_hour")) * 60 + col(
        "order_minute"
    )
    store_day_window = Window.partitionBy("store_id", "day").orderBy("minute")

    def cumulative_orders(offset: int) -> Column:
        frame = store_day_window.rangeBetween(Window.unboundedPreceding, offset)
        return zeroifnull(F.sum("placed").over(frame))

    minute_counts = (
        orders.groupBy(minute_keys)
        .agg(count_if(has_store_and_order_time()).alias("placed"))
        .withColumn("days_ahead", explode(days_ahead))
        .withColumns({"day": date_add("order_date", "days_ahead"), "minute": minute})
        .withColumn("recent_orders", cumulative_orders(-1) - cumulative_orders(-61))
        .filter(col("days_ahead") == 0)
    )
    minute_features = with_conditions(minute_counts, stores, latest_readings(readings))
    return join_summary(orders, minute_features, minute_keys).select(
        "order_id",
        "store_id",
        *ORDER_TIME_COLUMNS,
        "traffic_level",
        "weather",
        "recent_orders",
    )


def _build_regression_terms(names: Iterable[str]) -> dict[str, Column]:
    """Build traffic and rain indicators, plus a hinge term for each load knot in ``names``."""
    knots = {
        name: name.removeprefix(_LOAD_TERM_PREFIX)
        for name in names
        if name.startswith(_LOAD_TERM_PREFIX)
    }
    load_terms = {
        name: clip(col("recent_orders") - int(n), low=0) for name, n in knots.items()
    }
    return {**traffic_weather_features(), **load_terms}


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Linear model of delivery minutes: intercept, traffic, rain, load and a per-store effect."""

    coefficients: dict[str, float]
    store_effects: DataFrame

    @classmethod
    def train(cls, features: DataFrame) -> "DeliveryTimeModel":
        """Fit with Huber loss using iteratively reweighted least squares (IRLS).

        Uses the rows from ``build_checkout_features`` that have a valid delivery duration.
        """
        train_df = features.filter(has_valid_duration())
        median, knots = train_df.agg(
            F.median(F.round(delivery_minutes())),
            percentile("recent_orders", LOAD_QUANTILES),
        ).first()
        empty_effects = read_tables(features.sparkSession, [], _STORE_EFFECTS_SCHEMA)
        if median is None:
            return cls({"base": FALLBACK_MINUTES}, empty_effects)
        model = cls({"base": median}, empty_effects)
        terms = _build_regression_terms(
            [f"{_LOAD_TERM_PREFIX}{int(knot)}" for knot in knots]
        )
        for _ in range(IRLS_ITERATIONS):
            model = cls._refit(model.predict(train_df), terms)
        return model

    @classmethod
    def _refit(
        cls, predictions: DataFrame, terms: dict[str, Column]
    ) -> "DeliveryTimeModel":
        """Run one IRLS step, down-weighting orders with large residuals in the previous fit."""
        order_count = col("timed_orders")
        abs_error = F.abs(delivery_minutes() - col("predicted_minutes"))
        weight = (HUBER_DELTA_MINUTES / clip(abs_error, low=HUBER_DELTA_MINUTES)).cast(
            "decimal(13,12)"
        )
        group_totals = materialize(
            predictions.withColumns({**terms, "weight": weight})
            .groupBy("store_id", *terms)
            .agg(
                F.sum("weight").alias("timed_orders"),
                F.sum(col("weight") * delivery_seconds()).alias("timed_seconds"),
            )
        )
        fitted, _ = fit_store_fixed_effects(group_totals, list(terms))
        # Round off floating-point noise, which depends on task completion order.
        coefficients = {
            term: round(minutes or 0.0, 4) for term, minutes in fitted.items()
        }

        residual_sum = seconds_to_minutes(F.sum("timed_seconds")) - sum(
            minutes * F.sum(order_count * col(term))
            for term, minutes in coefficients.items()
        )
        intercept = group_totals.agg(residual_sum / F.sum(order_count)).first()[0]
        effect = (residual_sum - intercept * F.sum(order_count)) / (
            F.sum(order_count) + STORE_PRIOR_ORDERS
        )
        by_store = group_totals.filter(col("store_id").isNotNull()).groupBy("store_id")
        return cls(
            {"base": intercept, **coefficients},
            by_store.agg(effect.alias("store_effect")),
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Null or unseen stores get a store effect of zero."""
        terms = _build_regression_terms(self.coefficients)
        minutes = sum(
            (self.coefficients.get(name, 0.0) * term for name, term in terms.items()),
            self.coefficients["base"] + zeroifnull("store_effect"),
        )
        return (
            join_summary(features, self.store_effects, ["store_id"], "left")
            .withColumn("predicted_minutes", clip(minutes, low=MIN_MINUTES))
            .drop("store_effect")
        )

    def save(self, folder: str) -> None:
        spark = self.store_effects.sparkSession
        coefficients = create_literal_df(
            spark, self.coefficients.items(), _COEFFICIENTS_SCHEMA
        )
        write_table(coefficients, f"{folder}/coefficients")
        write_table(self.store_effects, f"{folder}/store_effects")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DeliveryTimeModel":
        coefficients = read_tables(
            spark, [f"{folder}/coefficients"], _COEFFICIENTS_SCHEMA
        )
        effects = read_tables(spark, [f"{folder}/store_effects"], _STORE_EFFECTS_SCHEMA)
        return cls(dict(coefficients.collect()), effects)


@dataclass(frozen=True)
class BreachRiskModel:
    """Isotonic regression of breach probability on predicted minutes past the promised time."""

    delivery_time: DeliveryTimeModel
    curve: IsotonicRegressionModel

    @classmethod
    def train(cls, features: DataFrame) -> "BreachRiskModel":
        """Fit on the rows from ``build_checkout_features`` that have a known outcome."""
        delivery_time = DeliveryTimeModel.train(features)
        breach_rates = materialize(
            delivery_time.predict(features.dropna(subset=ORDER_TIME_COLUMNS))
            .groupBy(
                (rint(_predicted_overrun() / OVERRUN_STEP) * OVERRUN_STEP).alias(
                    "overrun"
                )
            )
            .agg(
                avg(is_breached().cast("int")).alias("share"),
                count("*").alias("orders"),
            )
        )
        # Anchor the curve with a synthetic order at each end, at twice the max absolute overrun.
        bound = 2 * (
            breach_rates.agg(F.max(F.abs("overrun"))).first()[0] or OVERRUN_STEP
        )
        anchors = [(-bound, 0.0, 1), (bound, 1.0, 1)]
        train_df = breach_rates.union(
            create_literal_df(features.sparkSession, anchors, breach_rates.schema)
        )
        estimator = IsotonicRegression(
            featuresCol="overrun",
            labelCol="share",
            weightCol="orders",
            predictionCol="risk",
        )
        return cls(delivery_time, estimator.fit(train_df))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``breach_probability``, which is 0 for orders with no promised delivery time."""
        overrun = coalesce(_predicted_overrun(), lit(float("-inf")))
        predictions = self.delivery_time.predict(features).withColumn(
            "overrun", overrun
        )
        return (
            self.curve.transform(predictions)
            .withColumn("breach_probability", F.round("risk", 9))
            .drop("overrun", "risk")
        )

    def save(self, folder: str) -> None:
        self.delivery_time.save(f"{folder}/delivery_time")
        self.curve.write().overwrite().save(f"{folder}/curve")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BreachRiskModel":
        delivery_time = DeliveryTimeModel.load(spark, f"{folder}/delivery_time")
        return cls(delivery_time, IsotonicRegressionModel.load(f"{folder}/curve"))


def _predicted_overrun() -> Column:
    """Return the predicted minus the promised delivery duration, in minutes."""
    promised_minutes = seconds_to_minutes(
        seconds_between(col("order_time"), col("promised_delivery_time"))
    )
    return col("predicted_minutes") - promised_minutes
