"""Parse ``csv_lines`` into typed rows and apply row-level validation.

Line 1 of each file is the header, which may list the table's columns in any order. All other
non-empty lines are data lines. Lines that do not target a stored table are ignored.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    element_at,
    get,
    inline,
    lit,
    sort_array,
    split,
    transform,
    when,
)

from shelfclock.functions.csv_text import parse_field, split_fields
from shelfclock.functions.labels import first_matching_label, map_values
from shelfclock.functions.limits import TOO_LONG, broken_limits
from shelfclock.operators.joins import broadcast_if_small
from shelfclock.schema import CSV_LINES, DOMAINS, STORED_TABLES, Table
from shelfclock.sources.parquet import materialize

FILE_KEYS = ("target_table", "file_name")
MALFORMED = "malformed"
# When all tables are parsed at once, codegen would produce a method too large to JIT-compile.
WIDE_PARSE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def filter_stored_table_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that target a stored table, including headers."""
    return lines.filter(
        col("target_table").isin([table.name for table in STORED_TABLES])
    )


def is_data_line() -> Column:
    """Return whether a line is neither a header nor empty."""
    return (col("line_no") != 1) & (col("line_text") != "")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's schema ``columns`` and their positions in the header (``places``).

    Positions are 1-based. ``places`` is null unless the header contains exactly those columns.
    """
    columns_by_table = {table.name: ",".join(table.columns) for table in STORED_TABLES}
    positions = transform(
        "columns", lambda name: array_position("header", name).cast("int")
    )
    matches_schema = sort_array("header") == sort_array("columns")
    return (
        filter_stored_table_lines(lines)
        .filter(col("line_no") == 1)
        .withColumn("header", split_fields(col("line_text")))
        .withColumn(
            "columns", split(map_values(col("target_table"), columns_by_table), ",")
        )
        .select(*FILE_KEYS, "columns", when(matches_schema, positions).alias("places"))
    )


def split_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Split each data line into ``fields`` in schema order, or null if it is ``malformed``.

    ``headers`` is the output of ``parse_file_headers``. If omitted, it is derived from ``lines``.
    """
    headers = materialize(parse_file_headers(lines)) if headers is None else headers
    ordered_fields = transform(
        "places", lambda position: element_at("fields", position)
    )
    return (
        filter_stored_table_lines(lines)
        .filter(is_data_line())
        .join(broadcast_if_small(headers), list(FILE_KEYS), "left")
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn(
            MALFORMED, ~(array_size("fields") == array_size("places")).eqNullSafe(True)
        )
        .withColumn("fields", when(~col(MALFORMED), ordered_fields))
    )


def explode_fields(lines: DataFrame) -> DataFrame:
    """Explode well-formed data lines into one ``column_name``, ``field_text`` row per field."""
    return (
        split_lines(lines)
        .select(
            "*",
            inline(arrays_zip("columns", "fields")).alias("column_name", "field_text"),
        )
        .select("line_id", "column_name", "target_table", "field_text")
    )


def cast_to_schema(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to their schema types. Empty or invalid fields become null.

    Adds ``invalid_fields``, the count of fields that are unparseable, too large or too long, and
    ``failed_check``, which flags rows with a value outside its declared range or allowed values.
    """
    parsed_df = raw_df.withColumns(
        {f"_{name}": parse_field(col(name), DOMAINS[name].type) for name in columns}
    )
    values = {}
    invalid_flags = []
    failed_checks = [lit(False)]
    for name in columns:
        value = col(f"_{name}")
        violations = broken_limits(value, DOMAINS[name])
        values[name] = (
            when(~violations.pop(TOO_LONG), value) if TOO_LONG in violations else value
        )
        invalid_flags.append(
            when((col(name) != "") & values[name].isNull(), 1).otherwise(0)
        )
        failed_checks.extend(violations.values())
    return parsed_df.withColumns(
        {
            **values,
            "invalid_fields": reduce(add, invalid_flags),
            "failed_check": reduce(or_, failed_checks).eqNullSafe(True),
        }
    ).drop(*(f"_{name}" for name in columns))


def parse_typed_lines(split_df: DataFrame, *tables: Table) -> DataFrame:
    """Filter ``split_lines`` output to ``tables``, adding typed columns and ``invalid_fields``.

    Columns that are not in a line's target table are null, and ``key`` is a copy of its primary
    key. ``fault`` is the first of ``malformed``, ``invalid_field``, ``empty_key`` and
    ``failed_check`` that applies, or null if the line passes row-level validation.
    """

    def extract_field(name: str) -> Column:
        positions = {t.name: t.columns.index(name) for t in tables if name in t.columns}
        return get("fields", map_values(target_table, positions)).alias(name)

    target_table = col("target_table")
    columns = list(dict.fromkeys(name for table in tables for name in table.columns))
    raw_df = split_df.filter(
        target_table.isin([table.name for table in tables])
    ).select(*CSV_LINES.columns, MALFORMED, *map(extract_field, columns))
    key = coalesce(
        *(when(target_table == table.name, col(table.key)) for table in tables)
    )
    error_label = first_matching_label(
        {
            MALFORMED: col(MALFORMED),
            "invalid_field": col("invalid_fields") > 0,
            "empty_key": key.isNull(),
            "failed_check": col("failed_check"),
        }
    )
    typed_df = cast_to_schema(raw_df, columns).withColumns(
        {"key": key, "fault": error_label}
    )
    return typed_df.drop(MALFORMED, "failed_check")
