"""The data model: a single definition of every table's columns, types and constraints.

A column name has the same meaning in every table. A table's first column is its primary key,
and any later column named after another table's key is a foreign key to that table.
All columns except the primary key are nullable.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRAFFIC_LEVELS = ("low", "medium", "high")


@dataclass(frozen=True)
class Domain:
    """A column's valid values: a Spark type plus constraints that Spark does not enforce."""

    type: DataType
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    allowed: tuple[str, ...] | None = None


ID = Domain(LongType())
INTEGER = Domain(IntegerType())
MONEY = Domain(DecimalType(10, 2))
DATE = Domain(DateType())
TIME = Domain(TimestampNTZType())
TEXT = Domain(StringType())

DOMAINS = {
    "customer_id": ID,
    "store_id": ID,
    "product_id": ID,
    "rider_id": ID,
    "stock_id": ID,
    "order_id": ID,
    "order_item_id": ID,
    "flag_id": ID,
    "update_id": ID,
    "line_id": ID,
    "trip_id": ID,
    "capacity": INTEGER,
    "shelf_life_days": INTEGER,
    "quantity": INTEGER,
    "line_no": INTEGER,
    "hour": Domain(IntegerType(), bounds=(0, 23)),
    "unit_cost": MONEY,
    "price": MONEY,
    "order_value": MONEY,
    "price_at_order": MONEY,
    "opening_date": DATE,
    "join_date": DATE,
    "stock_in_date": DATE,
    "date": DATE,
    "order_time": TIME,
    "promised_delivery_time": TIME,
    "actual_delivery_time": TIME,
    "changed_at": TIME,
    "received_at": TIME,
    "picked_up_at": TIME,
    "returned_at": TIME,
    "city": Domain(StringType(), max_length=50),
    "zone": Domain(StringType(), max_length=50),
    "product_name": Domain(StringType(), max_length=100),
    "category": Domain(StringType(), max_length=50),
    "batch_id": Domain(StringType(), max_length=20),
    "traffic_level": Domain(StringType(), max_length=10, allowed=TRAFFIC_LEVELS),
    "weather": Domain(StringType(), max_length=20),
    "target_table": TEXT,
    "file_name": TEXT,
    "line_text": TEXT,
}


@dataclass(frozen=True)
class Table:
    """A table definition: a name and an ordered list of columns from ``DOMAINS``."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, DOMAINS[name].type) for name in self.columns]
        )

    @property
    def parents(self) -> tuple["Table", ...]:
        """The stored tables referenced by this table's foreign keys, matched by column name."""
        return tuple(table for table in STORED_TABLES if table.key in self.columns[1:])


CUSTOMERS = Table("customers", ("customer_id", "city"))
STORES = Table("dark_stores", ("store_id", "city", "zone", "capacity", "opening_date"))
PRODUCTS = Table(
    "products",
    ("product_id", "product_name", "category", "shelf_life_days", "unit_cost", "price"),
)
RIDERS = Table("riders", ("rider_id", "store_id", "join_date"))
RESTOCKS = Table(
    "inventory_stock",
    ("stock_id", "store_id", "product_id", "stock_in_date", "quantity", "batch_id"),
)
ORDERS = Table(
    "delivery_orders",
    (
        "order_id",
        "customer_id",
        "store_id",
        "rider_id",
        "order_time",
        "promised_delivery_time",
        "actual_delivery_time",
        "order_value",
    ),
)
ITEMS = Table(
    "order_items",
    ("order_item_id", "order_id", "product_id", "quantity", "price_at_order"),
)
READINGS = Table(
    "weather_traffic_flags",
    ("flag_id", "date", "zone", "hour", "traffic_level", "weather"),
)

# Listed in dependency order: parent tables before their children.
STORED_TABLES = (CUSTOMERS, STORES, PRODUCTS, RIDERS, RESTOCKS, ORDERS, ITEMS, READINGS)

# Input feeds: order CDC events (the full row after each change) and staged CSV lines.
UPDATES = Table(
    "order_updates", ("update_id", "changed_at", "received_at", *ORDERS.columns)
)
CSV_LINES = Table(
    "csv_lines", ("line_id", "target_table", "file_name", "line_no", "line_text")
)

# Log of rider pickup and return times. This table is never loaded or exported.
TRIPS = Table("rider_trips", ("trip_id", "order_id", "picked_up_at", "returned_at"))

ALL_TABLES = (*STORED_TABLES, UPDATES, CSV_LINES, TRIPS)


def group_by_dependency_level(
    tables: Iterable[Table] = STORED_TABLES,
) -> list[list[Table]]:
    """Topologically sort tables into levels, so each references only tables in earlier levels."""
    remaining, levels = list(tables), []
    while remaining:
        levels.append(
            [table for table in remaining if set(table.parents).isdisjoint(remaining)]
        )
        remaining = [table for table in remaining if table not in levels[-1]]
    return levels
