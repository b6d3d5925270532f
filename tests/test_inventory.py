from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from shelfclock.inventory.baskets import frequent_baskets
from shelfclock.inventory.restocking import restock_plan, restock_schedule
from shelfclock.schema import ITEMS, PRODUCTS, STORES
from shelfclock.session import create_literal_df
from tests.support.compare import assert_rows
from tests.support.tables import to_dataframe

START = date(2025, 1, 1)


@pytest.fixture
def plan_for(spark):
    """Return a factory that builds a restock plan for one store and one perishable product."""

    def build_plan(total_sold: int | None, **options):
        demand_df = create_literal_df(
            spark, [(1, 1, total_sold)], "store_id int, product_id int, total_sold int"
        )
        products_df = to_dataframe(spark, PRODUCTS, [{"shelf_life_days": 10}])
        return restock_plan(
            to_dataframe(spark, STORES, [{}]), products_df, demand_df, **options
        )

    return build_plan


@pytest.mark.parametrize(
    ("sold", "gap", "restocks", "quantity", "last_day"),
    [
        (600, 3, 30, 20, 87),
        (None, 18, 5, 6, 72),
        (30, 2, 45, 5, 88),
        (-40, 100, 1, 5, 0),
    ],
)
def test_schedule_distributes_demand_across_restocks(
    plan_for, sold, gap, restocks, quantity, last_day
):
    schedule_df = restock_schedule(plan_for(sold, gaps=(gap, 14)), START)
    summary_df = schedule_df.agg(count("*"), F.max("quantity"), F.max("stock_in_date"))
    assert_rows(summary_df, [(restocks, quantity, START + timedelta(days=last_day))])


def test_cover_factor_scales_demand_without_rounding_error(plan_for):
    assert plan_for(3000, cover=Decimal("1.15")).first().qty_per_restock == 115


def test_schedule_respects_horizon_and_first_id(plan_for):
    schedule_df = restock_schedule(plan_for(600), START, horizon_days=3, first_id=41)
    assert_rows(
        schedule_df,
        [(41, 1, 1, START, 20, "B41"), (42, 1, 1, date(2025, 1, 4), 20, "B42")],
    )


def test_large_basket_does_not_cause_combinatorial_explosion(spark):
    typical_items = [
        {"order_id": order_id, "product_id": product}
        for order_id in range(9)
        for product in range(5)
    ]
    large_basket = [{"order_id": 9, "product_id": product} for product in range(20_000)]
    result_df = frequent_baskets(
        to_dataframe(spark, ITEMS, typical_items + large_basket)
    )
    itemsets = [
        itemset for size in (2, 3, 4) for itemset in combinations("01234", size)
    ]
    assert_rows(
        result_df, ((",".join(itemset), len(itemset), 10, 1.0) for itemset in itemsets)
    )
