"""Generate a small test dataset with a high rate of edge cases and data quality issues.

All data is synthetic, including the malformed CSV text. Values are sampled from short lists, so
ties, duplicates and orphaned foreign keys are common. The dates span midnight, a weekend and the
start of daylight saving time in the test session's time zone.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from shelfclock import schema
from shelfclock.schema import Table

FIRST_DAY = date(2025, 3, 7)
DAYS = [
    FIRST_DAY + timedelta(days=offset)
    for offset in (0, 1, 2, 2, 3, 4, 9, 10, 17, 23, 24)
]
HOURS = (0, 1, 2, 2, 3, 12, 23)
TEXTS = (
    "",
    " padded ",
    'a "quoted" word',
    "one, two",
    "back\\slash",
    "Zoë 🍞",
    "two\nlines",
)
MONEY = [Decimal(text) for text in ("0.00", "0.05", "-3.10", "12.34", "99999999.99")]
DURATIONS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (-3, 0, 7.5, 12, 15, 16, 21, 30, 60, 400)
    for micros in (0, 0, 1)
]

CHOICES = {
    "customer_id": (1, 1, 1, *range(2, 15)),
    "store_id": (1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 9),
    "product_id": (1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 11),
    "rider_id": (1, 1, 1, *range(2, 15)),
    "order_id": range(1, 430),
    "city": ("Ashby", "Ashby", "Ashby", "Érd", "ASHBY ", ""),
    "zone": ("North", "North", "North", "Quay, East", "north "),
    "capacity": (-1, 0, 40, 300, 5000),
    "product_name": TEXTS,
    "category": ("Dairy", "Dairy", "dairy ", "Drinks", ""),
    "shelf_life_days": (-1, 0, 1, 2, 3, 10, 11, 9999, 2**31 - 1),
    "quantity": (-2, 0, 1, 1, 2, 3, 8),
    "batch_id": ("B1", "B2", *TEXTS),
    "hour": (*HOURS, *HOURS, 24, -1),
    "traffic_level": (*schema.TRAFFIC_LEVELS, *schema.TRAFFIC_LEVELS, "jam"),
    "weather": ("Clear", "Rain", "Rain", "rain", "Rain "),
    **dict.fromkeys(("unit_cost", "price", "order_value", "price_at_order"), MONEY),
    **dict.fromkeys(("opening_date", "join_date", "stock_in_date", "date"), DAYS),
}
ROW_COUNTS = {
    schema.CUSTOMERS: 12,
    schema.STORES: 7,
    schema.PRODUCTS: 9,
    schema.RIDERS: 12,
    schema.RESTOCKS: 150,
    schema.ORDERS: 400,
    schema.ITEMS: 1200,
    schema.READINGS: 250,
}
BAD_FIELDS = (
    *(
        "",
        '""',
        " 1",
        "+1",
        "1e3",
        "1.",
        ".5",
        "12.5",
        "-0",
        "007",
        "1.000",
        "twelve",
        "NULL",
    ),
    *("2147483648", "9223372036854775808", "-9223372036854775808", "9" * 50, "١٢"),
    *(
        "99999999.995",
        "-99999999.994",
        "0.005",
        "-0.005",
        "84.10000000000001",
        "1." + "4" * 60,
    ),
    *("2025-02-30", "2025-3-7", "0000-01-01", "2024-02-29", "2025-03-09T02:30:00"),
    *("2025-03-09 02:30:00.123456789", "2025-03-09 24:00:00", "2025-03-09 10:00:60"),
    *("High", "x" * 3000, "🍞" * 20, '"open', 'in"side', '"closed"early'),
)


def generate_messy_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate all eleven tables, enforcing only non-null, unique primary keys.

    The feeds are looser: updates may be exact duplicates, and trips may repeat or omit order IDs.
    """
    rng = Random(seed)
    tables = {
        table: _generate_rows(rng, table, num_rows)
        for table, num_rows in ROW_COUNTS.items()
    }
    for restock in rng.sample(tables[schema.RESTOCKS], 50):
        restock["quantity"] = rng.randint(10, 60)
    peak_hour = datetime.combine(DAYS[2], datetime.min.time()) + timedelta(hours=2)
    for order in rng.sample(tables[schema.ORDERS], 20):
        order.update(_generate_order_times(rng, peak_hour), store_id=1)
    feeds = {
        schema.UPDATES: _generate_updates(rng),
        schema.CSV_LINES: _generate_csv_lines(rng),
    }
    return {
        **tables,
        **feeds,
        schema.TRIPS: _generate_trips(rng, tables[schema.ORDERS]),
    }


def _generate_trips(rng: Random, orders: list[dict]) -> list[dict]:
    trips = []
    for order in rng.choices([order for order in orders if order["order_time"]], k=300):
        picked_up_at = order["order_time"] + timedelta(
            minutes=rng.choice((-15, 0, 0, 2.5, 15))
        )
        duration = timedelta(
            minutes=rng.choice((*(-5, 0, 15, 15, 30, 44) * 8, 360, 3000))
        )
        trip = {
            "order_id": order["order_id"],
            "picked_up_at": picked_up_at,
            "returned_at": picked_up_at + duration,
        }
        trips.append(
            {name: value for name, value in trip.items() if rng.random() > 0.05}
        )
    return [*trips, {**trip, "order_id": 9999}]


def _generate_order_times(rng: Random, hour_start: datetime) -> dict:
    placed_at = hour_start + timedelta(minutes=rng.choice((0, 0, 15, 30, 59, 59.999)))
    return {
        "order_time": placed_at,
        "promised_delivery_time": placed_at + timedelta(minutes=rng.choice((12, 15))),
        "actual_delivery_time": placed_at + rng.choice(DURATIONS),
    }


def _generate_row(rng: Random, table: Table, days: list[date] = DAYS) -> dict:
    midnight = datetime.combine(rng.choice(days), datetime.min.time())
    times = _generate_order_times(rng, midnight + timedelta(hours=rng.choice(HOURS)))
    return {
        name: (
            None
            if rng.random() < 0.07
            else times.get(name) or rng.choice(CHOICES[name])
        )
        for name in table.columns[1:]
    }


def _generate_rows(rng: Random, table: Table, num_rows: int) -> list[dict]:
    rows = []
    for key in range(1, num_rows + 1):
        values = (
            rng.choice(rows)
            if rows and rng.random() < 0.05
            else _generate_row(rng, table)
        )
        rows.append({**values, table.key: key})
    rng.shuffle(rows)
    return rows


def _generate_updates(rng: Random) -> list[dict]:
    start = datetime.combine(DAYS[2], datetime.min.time())
    updates = []
    for update_id in range(1, 401):
        changed_at = start + timedelta(minutes=30 * rng.randint(0, 8))
        updates.append(
            {
                **_generate_row(rng, schema.ORDERS, DAYS[1:4]),
                "update_id": update_id,
                "order_id": rng.randint(330, 480),
                "changed_at": changed_at,
                "received_at": changed_at + rng.choice(DURATIONS),
            }
        )
    updates += rng.choices(updates, k=40)
    rng.shuffle(updates)
    return updates


def _generate_csv_field(rng: Random, value) -> str:
    if rng.random() < 0.025:
        return rng.choice(BAD_FIELDS)
    text = "" if value is None else str(value).replace("\n", " ")
    if isinstance(value, int) and rng.random() < 0.2:
        text += ".0"
    if '"' in text or "," in text or rng.random() < 0.1:
        text = '"' + text.replace('"', '""') + '"'
    return text


def _generate_csv_lines(rng: Random) -> list[dict]:
    files = [
        ("unknown_table", 1, ["a,b", "1,2"]),
        ("riders", 1, ["store_id,rider_id,join_date"]),
    ]
    for table, num_rows in ROW_COUNTS.items():
        rows = _generate_rows(rng, table, min(2 * num_rows, num_rows + 30))
        rows += [
            {**row, table.key: rng.randint(1, num_rows)}
            for row in rows[: num_rows // 10]
        ]
        for file_rows in (rows[::2], rows[1::2]):
            columns = rng.sample(table.columns, len(table.columns))
            header = ",".join(columns)
            lines = [
                ",".join(_generate_csv_field(rng, row[name]) for name in columns)
                for row in file_rows
            ]
            lines += ["", header, lines[0] + ",", lines[0].partition(",")[2]]
            files.append((table.name, 1, [header, *lines]))
        # Put every bad field in every column, then add files with invalid and missing headers.
        lines = [",".join([bad_field] * len(columns)) for bad_field in BAD_FIELDS]
        files.append((table.name, 1, [header, *lines]))
        files.append((table.name, 1, [header.replace(table.key, "id"), *lines[:3]]))
        files.append((table.name, 2, lines[:3]))
    rows = [
        {
            "target_table": target_table,
            "file_name": f"{file_index}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for file_index, (target_table, first_line_no, lines) in enumerate(files)
        for line_no, text in enumerate(lines, first_line_no)
    ]
    rows = [{"line_id": line_id, **row} for line_id, row in enumerate(rows, 1)]
    rng.shuffle(rows)
    return rows
