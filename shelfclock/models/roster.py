"""Build a daily roster that assigns riders to the shifts where they prevent the most late orders.

An order queues when all of its store's riders are busy. The probability of queueing depends on the
hourly order volume and the ride duration, which is fitted to each store's deliveries and increases
with traffic and rain. A store's late rate in low-load hours is treated as an unavoidable baseline;
whether queueing makes the remaining orders late depends on the slack between the ride duration and
the promised time. Additional riders on a shift have diminishing returns, so greedily filling each
zone's highest-value slots is optimal. Stores in the same city and zone share a rider pool.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    ceil,
    col,
    collect_list,
    count_distinct,
    desc,
    exp,
    explode,
    expm1,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfclock.delivery.conditions import store_hour_conditions
from shelfclock.delivery.estimates import DEFAULT_FORMULA
from shelfclock.functions.clock import (
    HOURS_PER_DAY,
    seconds_to_minutes,
    seconds_between,
)
from shelfclock.functions.labels import first_matching_label, map_values
from shelfclock.functions.numeric import clip, sum_or_zero
from shelfclock.functions.orders import (
    has_store_and_order_time,
    order_date,
    timing_totals,
)
from shelfclock.operators.joins import join_summary, union_all
from shelfclock.operators.running import rank_within
from shelfclock.operators.skew import repartition_for_parallelism
from shelfclock.sources.parquet import materialize

# Start hour of each shift. Together the shifts cover the full day.
SHIFT_STARTS = {"day": 7, "evening": 15, "night": 23}
SHIFT_HOURS = 8
POSTS_PER_BLOCK = 1024


def estimate_shift_demand(
    orders: DataFrame, stores: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return daily breaches per store and shift, both as observed and if every order queued.

    ``hours`` holds each hour's mean busy riders (``riders_out``) and preventable breaches
    (``at_stake``). The probability of needing more than ``ample`` riders is far below 1e-6.
    """
    # Each order occupies a rider for a round trip, and a queued order waits about one ride.
    busy_riders = col("orders") * 2 * col("ride") / 60
    slack = zeroifnull(clip(col("promise") - col("ride"), low=0))
    baseline_breaches = col("orders") * col("late_when_calm")
    preventable_breaches = (col("orders") - baseline_breaches) * exp(
        -slack / col("ride")
    )
    hour = struct(
        busy_riders.alias("riders_out"), preventable_breaches.alias("at_stake")
    )
    peak_busy_riders = F.max(busy_riders)
    return (
        _average_hourly_profile(
            orders.filter(has_store_and_order_time()), stores, readings
        )
        .groupBy("store_id", _shift_for_hour(col("order_hour")).alias("shift"))
        .agg(
            sort_array(collect_list(hour)).alias("hours"),
            ceil(peak_busy_riders + 6 * sqrt(peak_busy_riders) + 6).alias("ample"),
            F.sum("breaches").alias("observed_breaches"),
            F.sum(baseline_breaches + preventable_breaches).alias("unstaffed_breaches"),
        )
    )


def build_shift_slots(
    orders: DataFrame, stores: DataFrame, readings: DataFrame, riders: DataFrame
) -> DataFrame:
    """Return one row per shift slot (``post``) with its marginal daily ``breaches_avoided``.

    Each shift gets ``ample`` slots plus its share of the pool's riders, so that every rider has a
    slot. A shift's slot count is capped at the number of riders in the pool.
    """
    shifts = materialize(
        _with_pool(estimate_shift_demand(orders, stores, readings), stores)
    )
    pools = union_all([shifts, _with_pool(riders, stores)]).groupBy("pool")
    pools = pools.agg(
        F.count("rider_id").alias("staff"), F.count("shift").alias("shifts")
    )
    slot_count = least("staff", col("ample") + ceil(col("staff") / col("shifts")))
    block_end = least(slot_count, col("block") + (POSTS_PER_BLOCK - 1))

    def add_avoided_breaches(acc: Column, hour: Column) -> Column:
        served_fraction = (
            _poisson_upper_tail(col("post"), hour.riders_out) / hour.riders_out
        )
        return acc + hour.at_stake * served_fraction

    return (
        join_summary(shifts, pools.filter(col("staff") > 0), ["pool"])
        .withColumn(
            "block", explode(sequence(lit(1), slot_count, lit(POSTS_PER_BLOCK)))
        )
        .transform(repartition_for_parallelism, "store_id", "shift", "block")
        .withColumn("post", explode(sequence("block", block_end)))
        .withColumn(
            "breaches_avoided", aggregate("hours", lit(0.0), add_avoided_breaches)
        )
        .drop("hours", "ample", "shifts", "block")
    )


def build_rider_roster(
    riders: DataFrame, stores: DataFrame, slots: DataFrame
) -> DataFrame:
    """Assign each rider a store and shift from the output of ``build_shift_slots``.

    Both are null if the rider's pool has no demand. Riders fill their home store's slots first,
    with the most senior taking the highest-value ones. The rest are assigned to unfilled slots at
    other stores in the pool. Each row has the rider's own ``breaches_avoided``, plus the daily
    ``observed_breaches`` of the whole store shift and its ``expected_breaches`` under this roster.
    """
    riders = _with_pool(riders, stores)
    slot_order = [desc("breaches_avoided"), "store_id", "shift", "post"]
    ranked = rank_within(slots, "turn", ["pool"], slot_order)
    selected_slots = materialize(ranked.filter(col("turn") <= col("staff")))
    remaining_breaches = F.max("unstaffed_breaches") - F.sum("breaches_avoided")
    shift_summary = selected_slots.groupBy("store_id", "shift").agg(
        F.round(F.max("observed_breaches"), 6).alias("observed_breaches"),
        F.round(clip(remaining_breaches, low=0), 6).alias("expected_breaches"),
    )
    slot = struct(
        (-col("breaches_avoided")).alias("priority"), "store_id", "shift", "post"
    )
    slot_rows = selected_slots.select("pool", "store_id", slot.alias("post"))
    nulls_last = col("join_date").isNull().alias("unknown")
    rider_rows = riders.select(
        "pool",
        "store_id",
        struct(nulls_last, "join_date", "rider_id", "store_id").alias("rider"),
    )

    home_matches = materialize(
        _match_riders_to_slots(union_all([rider_rows, slot_rows]), ["pool", "store_id"])
    )
    is_matched = col("rider").isNotNull() & col("post").isNotNull()
    pool_matches = _match_riders_to_slots(home_matches.filter(~is_matched), ["pool"])
    start_hour = map_values(col("post.shift"), SHIFT_STARTS)
    return (
        union_all([home_matches.filter(is_matched), pool_matches])
        .filter(col("rider").isNotNull())
        .select(
            "rider.rider_id",
            col("rider.store_id").alias("home_store_id"),
            "post.store_id",
            "post.shift",
            start_hour.alias("start_hour"),
            ((start_hour + SHIFT_HOURS) % HOURS_PER_DAY).alias("end_hour"),
            zeroifnull(-col("post.priority")).alias("breaches_avoided"),
        )
        .transform(join_summary, shift_summary, ["store_id", "shift"], "left")
    )


def _average_hourly_profile(
    orders: DataFrame, stores: DataFrame, readings: DataFrame
) -> DataFrame:
    """Average by store and hour of day. ``pace`` is a store's median delay-formula residual."""
    day_count = orders.agg(count_distinct(order_date())).first()[0]
    promised = seconds_between(col("order_time"), col("promised_delivery_time"))
    measures = (
        F.sum(promised).alias("seconds"),
        F.count(promised).alias("n"),
        *timing_totals(),
    )
    hourly = materialize(store_hour_conditions(orders, stores, readings, *measures))

    delays = DEFAULT_FORMULA.components()
    ride_minutes = DEFAULT_FORMULA.base_minutes + zeroifnull(delays["traffic_minutes"])
    ride_minutes += delays["rain_minutes"]
    observed = try_divide(seconds_to_minutes(col("timed_seconds")), col("timed_orders"))
    residual = observed - ride_minutes - delays["load_minutes"]
    store_offsets = hourly.groupBy("store_id").agg(
        percentile(residual, 0.5, hourly.timed_orders).alias("pace")
    )

    def sum_low_load(col_name: str) -> Column:
        return sum_or_zero(when(delays["load_minutes"] == 0, col(col_name)))

    order_count = F.sum("total_orders")
    averages = hourly.groupBy("store_id", "order_hour").agg(
        (order_count / day_count).alias("orders"),
        (F.sum("breached_orders") / day_count).alias("breaches"),
        # Smooth with one on-time order so that a small sample cannot give a 100% baseline rate.
        (sum_low_load("breached_orders") / (sum_low_load("total_orders") + 1)).alias(
            "late_when_calm"
        ),
        (F.sum(col("total_orders") * ride_minutes) / order_count).alias("ride"),
        try_divide(seconds_to_minutes(F.sum("seconds")), F.sum("n")).alias("promise"),
    )
    adjusted_ride = clip(
        col("ride") + zeroifnull("pace"), low=DEFAULT_FORMULA.min_minutes
    )
    return averages.join(store_offsets, "store_id").withColumn("ride", adjusted_ride)


def _shift_for_hour(hour: Column) -> Column:
    return first_matching_label(
        {
            name: pmod(hour - start_hour, lit(HOURS_PER_DAY)) < SHIFT_HOURS
            for name, start_hour in SHIFT_STARTS.items()
        }
    )


def _poisson_upper_tail(count: Column, mean: Column) -> Column:
    """Return P(X >= count) for a Poisson X, using the Wilson-Hilferty normal approximation."""
    z_score = 3 * sqrt(count) * (cbrt(mean / count) - 1 + 1 / (9 * count))
    # Spark has no normal CDF; Page's logistic approximation is accurate to within 0.0002.
    normal_cdf = 1 / (1 + exp(-1.5976 * z_score * (1 + 0.04417 * z_score * z_score)))
    return when(count == 1, -expm1(-mean)).otherwise(normal_cdf)


def _with_pool(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the rider ``pool`` key. A store with a null city or zone gets its own pool."""
    is_location_missing = col("city").isNull() | col("zone").isNull()
    pool = struct(
        "city", "zone", when(is_location_missing, col("store_id")).alias("store_id")
    )
    return df.join(stores, "store_id", "left").select(*df.columns, pool.alias("pool"))


def _match_riders_to_slots(unmatched: DataFrame, keys: list[str]) -> DataFrame:
    """Pair each group's nth ``rider`` with its nth ``post``. Unmatched rows get a null side."""
    tagged = unmatched.withColumn("is_post", col("rider").isNull())
    return (
        rank_within(tagged, "turn", [*keys, "is_post"], ["rider", "post"])
        .groupBy(*keys, "turn")
        .agg(F.max("rider").alias("rider"), F.max("post").alias("post"))
        .drop("turn")
    )
