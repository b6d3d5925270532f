"""Test the core reports on a small dataset with hand-calculated expected results.

Order 1 is exactly on time, 2 is a microsecond late and 3 is undelivered. Order 4 crosses midnight,
5 and 8 have no weather/traffic reading, and 7 has no store. Store 3 has orders but no stock,
store 4 has stock but no orders, and store 5 has only a zero-quantity restock.
"""

from datetime import date, timedelta

import pytest

from shelfclock.delivery import breach_rates
from shelfclock.inventory.balance import stock_balance
from shelfclock.schema import ITEMS, ORDERS, READINGS, RESTOCKS
from tests.support.compare import collect_rows
from tests.support.tables import NOON, to_dataframe, order

FILES = {
    "customers": """customer_id,city
        1,Ashby
        2,Brook""",
    "dark_stores": """store_id,city,zone,capacity,opening_date
        1,Ashby,Z1,1000,2023-01-01
        2,Ashby,Z2,1500,2023-02-01
        3,Brook,Z3,900,2023-03-01
        4,Brook,Z4,800,2023-04-01
        5,Brook,Z5,2500,2023-05-01""",
    "products": """product_id,product_name,category,shelf_life_days,unit_cost,price
        1,Milk,Dairy,10,40.00,50.00
        2,Chips,Snacks,11,15.00,20.50
        3,Soap,Household,400,25.00,33.33""",
    "riders": """rider_id,store_id,join_date
        1,1,2023-06-01
        2,1,2023-07-01
        3,2,2023-08-01""",
    "orders": f"""{",".join(ORDERS.columns)}
        1,1,1,1.0,2024-01-01 10:00:00,2024-01-01 10:15:00,2024-01-01 10:15:00,150.00
        2,1,1,2.0,2024-01-01 10:59:00,2024-01-01 11:11:00,2024-01-01 11:11:00.000001,61.50
        3,1,1,,2024-01-01 11:00:00,2024-01-01 11:15:00,,50.00
        4,1,2,3.0,2024-01-01 23:59:00,2024-01-02 00:12:00,2024-01-02 00:20:00,150.00
        5,1,2,3.0,2024-01-01 12:00:00,2024-01-01 12:18:00,2024-01-01 12:10:00,66.66000000000001
        6,2,3,,2024-01-01 10:30:00,2024-01-01 10:45:00,2024-01-01 10:50:00,20.50
        7,2,,,2024-01-01 10:30:00,2024-01-01 10:45:00,2024-01-01 10:50:00,
        8,2,5,,2024-01-01 10:30:00,2024-01-01 10:45:00,2024-01-01 10:40:00,""",
    "order_items": """order_item_id,order_id,product_id,quantity,price_at_order
        1,1,1,2,50.00
        2,1,1,1,50.00
        3,2,2,3,20.50
        4,3,1,1,50.00
        5,4,1,3,50.00
        6,5,3,2,33.33
        7,6,2,1,20.50""",
    "inventory_stock": """stock_id,store_id,product_id,stock_in_date,quantity,batch_id
        1,1,1,2023-12-28,5,B1
        2,1,1,2023-12-31,3,B2
        3,1,2,2023-12-31,2,B3
        4,1,3,2023-12-31,0,B4
        5,2,1,2023-12-31,2,B5
        6,2,2,2023-12-31,7,B6
        7,4,1,2023-12-31,5,B7
        8,5,1,2023-12-31,0,B8""",
    "weather_traffic_flags": """flag_id,date,zone,hour,traffic_level,weather
        1,2024-01-01,Z1,10,high,Rain
        2,2024-01-01,Z1,11,low,Clear
        3,2024-01-01,Z2,23,medium,Cloudy
        4,2024-01-01,Z3,10,high,Clear""",
}


def split_lines(text: str) -> list[str]:
    return [line.strip() for line in text.strip().splitlines()]


def to_csv_lines(result) -> list[str]:
    rows = collect_rows(result)
    return [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]


def test_load_bucket_upper_bounds_are_five_and_twelve_orders(spark):
    orders = [
        order(NOON + timedelta(hours=order_count), minutes=20 if i == 0 else 10)
        for order_count in (5, 6, 12, 13)
        for i in range(order_count)
    ]
    assert to_csv_lines(
        breach_rates.breach_rate_by_load(to_dataframe(spark, ORDERS, orders))
    ) == [
        "Low (1-5),5,1,20.00",
        "Medium (6-12),18,2,11.11",
        "High (13+),13,1,7.69",
    ]
