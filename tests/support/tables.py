"""Helpers for building small test tables from Python values."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfclock.schema import ALL_TABLES, Table

NOON = datetime(2025, 3, 3, 12)


def to_arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the given table's schema.

    A missing primary key defaults to the 1-based row number; other missing columns are null.
    """
    keyed_rows = [
        {table.key: row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(keyed_rows, to_arrow_schema(table.schema))


def to_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Convert rows to a DataFrame, with the same defaults as ``to_arrow``."""
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            to_arrow(table, tables.get(table, ())), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def append_file(data_dir: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table's directory, simulating an incremental feed."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(to_arrow(table, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(
        table_dir / f"{len(list(table_dir.iterdir())):05}.parquet"
    )


def write_multi_file_tables(
    data_dir: Path, tables: Mapping[Table, Sequence[Mapping]], num_files: int = 5
) -> str:
    """Write each table's rows in reverse order, distributed round-robin across several files."""
    for table, rows in tables.items():
        for offset in range(num_files):
            append_file(data_dir, table, rows[::-1][offset::num_files])
    return str(data_dir)


def order(placed_at: datetime = NOON, minutes: float | None = 10, **overrides) -> dict:
    """Build an order row for store 1, promised in 15 minutes and delivered after ``minutes``."""
    return {
        "store_id": 1,
        "order_time": placed_at,
        "promised_delivery_time": placed_at + timedelta(minutes=15),
        "actual_delivery_time": (
            None if minutes is None else placed_at + timedelta(minutes=minutes)
        ),
        **overrides,
    }


def make_csv_line_rows(
    target_table: str, text: str, file_name: str = "a.csv"
) -> list[dict]:
    """Convert CSV text to ``csv_lines`` rows, one per line."""
    return [
        {
            "target_table": target_table,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(text.split("\n"), 1)
    ]
