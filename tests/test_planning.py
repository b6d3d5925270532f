"""Test the restock policy search and rider roster against brute-force references."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from shelfclock.models import jobs, roster
from shelfclock.models.restock_policy import (
    choose_policies,
    build_demand_histories,
    evaluate_policies,
)
from shelfclock.schema import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    READINGS,
    RESTOCKS,
    RIDERS,
    STORES,
)
from shelfclock.sources.dataset import Dataset
from tests.support.compare import assert_rows
from tests.support.tables import NOON, to_dataframe, order, write_tables


def simulate_inventory(
    demand: list[int], shelf_life_days: int | None, gap_days: int, quantity: int
) -> tuple[int, int, int]:
    """Simulate FIFO inventory with per-unit expiry and return (wasted, lost, peak) units."""
    inventory, wasted, lost, peak = [], 0, 0, 0
    for day, daily_demand in enumerate([*demand, 0]):
        if day % gap_days == 0 and day < len(demand):
            inventory += [
                math.inf if shelf_life_days is None else day + shelf_life_days
            ] * quantity
        unexpired = [expiry for expiry in inventory if expiry > day]
        wasted += len(inventory) - len(unexpired)
        lost += max(daily_demand - len(unexpired), 0)
        peak = max(peak, len(unexpired))
        inventory = unexpired[daily_demand:]
    return wasted, lost, peak


def test_outlier_order_date_adds_one_day_and_keeps_all_store_product_pairs(spark):
    orders_df = to_dataframe(
        spark, ORDERS, [order(NOON), order(NOON + timedelta(days=9000))]
    )
    items_df = to_dataframe(
        spark, ITEMS, [{"order_id": n, "product_id": n, "quantity": n} for n in (1, 2)]
    )
    histories_df, num_days = build_demand_histories(
        to_dataframe(spark, RESTOCKS), items_df, orders_df
    )
    assert num_days == 2
    assert_rows(histories_df.select("product_id", "demand_units"), [(1, 1), (2, 2)])


def test_chosen_policies_minimize_cost_for_capacity_used(spark):
    rng = Random(3)
    capacities = dict(enumerate([None, -1, 0, *range(2, 60, 3)], 1))
    candidates = {
        pair: [(0, 100)] + [(rng.randint(1, 20), rng.randint(0, 120)) for _ in range(4)]
        for pair in itertools.product(capacities, range(4))
    }
    candidates_df = spark.createDataFrame(
        [
            (*pair, 7, index, index == 1, peak_units, float(cost))
            for pair, policies in candidates.items()
            for index, (peak_units, cost) in enumerate(policies)
        ],
        "store_id long, product_id long, gap_days int, quantity long, is_current boolean, "
        "peak_units long, cost double",
    )
    stores_df = to_dataframe(
        spark, STORES, [{"capacity": capacity} for capacity in capacities.values()]
    )
    chosen = choose_policies(candidates_df, stores_df).collect()
    assert sorted(row[:2] for row in chosen) == sorted(candidates)

    for store, capacity in capacities.items():
        used_capacity = sum(row.peak_units for row in chosen if row.store_id == store)
        combinations = itertools.product(
            *(candidates[store, product] for product in range(4))
        )
        totals = [tuple(map(sum, zip(*combination))) for combination in combinations]
        min_cost = min(
            cost
            for required, cost in totals
            if capacity is None or required <= used_capacity
        )
        assert sum(row.cost for row in chosen if row.store_id == store) == min_cost
        if capacity is not None:
            assert used_capacity <= max(capacity, 0)
            assert used_capacity > capacity - 20 or min_cost == min(
                cost for _, cost in totals
            )


def test_chosen_policies_respect_capacity_and_cost_less_than_current_policies(
    spark, realistic_dir
):
    chosen = jobs.restock_policy_search(spark, realistic_dir).toPandas()
    stores = Dataset(spark, realistic_dir).stores.toPandas().set_index("store_id")
    spare_capacity = stores.capacity - chosen.groupby("store_id").peak_units.sum()
    assert spare_capacity.min() >= 0
    assert chosen.cost.sum() < 0.7 * chosen.current_cost.sum()


def test_constant_demand_selects_longest_restock_interval_within_shelf_life(
    spark, tmp_path
):
    tables = {
        PRODUCTS: [
            {"shelf_life_days": 5, "unit_cost": 10, "price": 20},
            {"shelf_life_days": 3},
        ],
        ORDERS: [order(NOON + timedelta(days=day)) for day in range(30)],
        ITEMS: [
            {"order_id": order_id, "product_id": product, "quantity": 4}
            for order_id in range(1, 31)
            for product in (1, 2)
        ],
    }
    assert_rows(
        jobs.restock_policy_search(spark, write_tables(tmp_path, tables)),
        [
            (1, 1, 5, 20, 120, 0, 0, 20, 30.0, 1200.0),
            (1, 2, 3, 12, 120, 0, 0, 12, 50.0, 1200.0),
        ],
    )


def test_shift_slot_value_follows_poisson_tail_probability(spark, monkeypatch):
    monkeypatch.setattr(roster, "POSTS_PER_BLOCK", 7)
    stores_df = to_dataframe(spark, STORES, [{"zone": "calm"}, {"zone": "jammed"}])
    readings = [
        {"zone": zone, "date": NOON.date(), "hour": 12, "traffic_level": level}
        for zone, level in {"calm": "low", "jammed": "high"}.items()
    ]
    orders_df = to_dataframe(
        spark, ORDERS, [order(minutes=None, store_id=store) for store in (1, 2)] * 9
    )
    riders_df = to_dataframe(
        spark, RIDERS, [{"store_id": store} for store in (1, 2)] * 40
    )
    slots = roster.build_shift_slots(
        orders_df, stores_df, to_dataframe(spark, READINGS, readings), riders_df
    ).collect()
    assert sorted(row.post for row in slots) == sorted([*range(1, 41)] * 2)
    assert {row.shift for row in slots} == {"day"}
    for row in slots:
        ride_minutes = {1: 7, 2: 16}[row.store_id]
        offered_load, orders_at_risk = 9 * 2 * ride_minutes / 60, 9 * math.exp(
            -max(15 - ride_minutes, 0) / ride_minutes
        )
        tail_probability = 1 - sum(
            math.exp(-offered_load) * offered_load**n / math.factorial(n)
            for n in range(row.post)
        )
        assert row.breaches_avoided == pytest.approx(
            orders_at_risk * tail_probability / offered_load, abs=0.01
        )


@pytest.mark.usefixtures("as_if_large")
def test_roster_fills_highest_value_slots_per_zone_with_fewest_transfers(
    spark, messy, messy_dir
):
    dataset = Dataset(spark, messy_dir)
    store_locations = {
        row["store_id"]: (row["city"], row["zone"]) for row in messy[STORES]
    }

    def get_pool_key(store):
        return (
            store
            if None in store_locations.get(store, [None])
            else store_locations[store]
        )

    slot_values = defaultdict(list)
    for slot in roster.build_shift_slots(
        dataset.orders, dataset.stores, dataset.readings, dataset.riders
    ).collect():
        slot_values[get_pool_key(slot.store_id)].append(slot.breaches_avoided)
    home_stores = {row["rider_id"]: row["store_id"] for row in messy[RIDERS]}
    pool_sizes = Counter(map(get_pool_key, home_stores.values()))
    optimal_value = sum(
        sum(sorted(slot_values[key], reverse=True)[:size])
        for key, size in pool_sizes.items()
    )

    plan = jobs.rider_roster_plan(spark, messy_dir).collect()
    assert sorted(row[:2] for row in plan) == sorted(home_stores.items())
    assert sum(row.breaches_avoided for row in plan) == pytest.approx(optimal_value)
    assigned = [row for row in plan if row.shift]
    assert all(
        get_pool_key(row.store_id) == get_pool_key(row.home_store_id)
        for row in assigned
    )
    shortfall = Counter(row.store_id for row in assigned) - Counter(
        home_stores.values()
    )
    assert (
        sum(row.store_id != row.home_store_id for row in assigned) == shortfall.total()
    )


def test_idle_store_riders_are_reassigned_only_within_their_zone(spark):
    stores_df = to_dataframe(
        spark, STORES, [{"city": "Ashby", "zone": zone} for zone in "aab"]
    )
    riders_df = to_dataframe(
        spark, RIDERS, [{"store_id": store} for store in (1, 2, 3, None)]
    )
    orders_df = to_dataframe(spark, ORDERS, [order(NOON.replace(hour=23))] * 20)
    slots_df = roster.build_shift_slots(
        orders_df, stores_df, to_dataframe(spark, READINGS), riders_df
    )
    plan_df = roster.build_rider_roster(riders_df, stores_df, slots_df)
    assert sorted(row[:6] for row in plan_df.collect()) == [
        (1, 1, 1, "night", 23, 7),
        (2, 2, 1, "night", 23, 7),
        (3, 3, None, None, None, None),
        (4, None, None, None, None, None),
    ]


def test_slower_store_gets_more_riders_and_more_riders_reduce_breaches(spark):
    stores_df = to_dataframe(
        spark, STORES, [{"city": "Ashby", "zone": zone} for zone in "aabb"]
    )
    delivery_minutes = {
        1: [5] * 12,
        2: [13] * 11 + [16],
        3: [5] * 12,
        4: [13] * 11 + [16],
    }
    orders = [
        order(minutes=minutes, store_id=store)
        for store in delivery_minutes
        for minutes in delivery_minutes[store]
    ]
    riders_df = to_dataframe(
        spark, RIDERS, [{"store_id": 1}] * 8 + [{"store_id": 3}] * 100
    )
    slots_df = roster.build_shift_slots(
        to_dataframe(spark, ORDERS, orders),
        stores_df,
        to_dataframe(spark, READINGS),
        riders_df,
    )
    plan = roster.build_rider_roster(riders_df, stores_df, slots_df).collect()
    rider_counts = Counter(row.store_id for row in plan)
    shifts = {row.store_id: row for row in plan}
    assert (
        rider_counts[2] > rider_counts[1] and rider_counts[3] + rider_counts[4] == 100
    )
    assert shifts[2].observed_breaches == 1
    assert (
        shifts[2].expected_breaches
        > shifts[4].expected_breaches
        == pytest.approx(1, abs=0.1)
    )
