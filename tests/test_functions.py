import csv
import itertools
import math
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.pandas.types import from_arrow_schema

from shelfclock import schema
from shelfclock.functions import clock, labels, numeric
from tests.support.compare import collect_rows


@pytest.fixture
def apply(spark):
    """Evaluate a column function on lists of Python values, one list per argument."""

    def evaluate(function, *arguments) -> list:
        column_names = [f"argument_{index}" for index in range(len(arguments))]
        table = pa.table([list(values) for values in arguments], column_names)
        spark_schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        df = spark.createDataFrame(table, spark_schema)
        return [
            row[0] for row in collect_rows(df.select(function(*map(col, column_names))))
        ]

    return evaluate


def test_percent_rounds_half_away_from_zero(apply):
    pairs = [
        *itertools.product(range(-70, 70), range(1, 330)),
        (201, 20000),
        (2**62, 3),
    ]

    def reference_percent(numerator: int, denominator: int) -> Fraction:
        hundredths = math.floor(
            Fraction(10000 * abs(numerator), denominator) + Fraction(1, 2)
        )
        return Fraction(hundredths if numerator > 0 else -hundredths, 100)

    assert apply(numeric.percent, *zip(*pairs)) == [
        reference_percent(*pair) for pair in pairs
    ]


def test_percent_returns_null_for_zero_denominator_or_null_input(apply):
    assert apply(numeric.percent, [1, 1, None], [0, None, 1]) == [None] * 3


def test_mean_percent_rounds_half_up_with_repeating_decimals(spark):
    shares_df = spark.sql(
        "FROM VALUES (1, 3), (1, 3), (1, 3), (1, 5000) AS shares (part, whole)"
    )
    percent = numeric.unrounded_percent(col("part"), col("whole"))
    mean = shares_df.agg(numeric.mean_percent(F.sum(percent), count("*"))).first()[0]
    assert mean == Decimal("25.01")


def test_average_two_percents_uses_decimal_arithmetic(apply):
    assert apply(
        numeric.average_two_percents, [Decimal("33.33")], [Decimal("10.02")]
    ) == [Decimal("21.68")]


def test_clip_preserves_null(apply):
    assert apply(lambda value: numeric.clip(value, 2, 5), [1, 3, 9, None]) == [
        2,
        3,
        5,
        None,
    ]


def test_truncating_and_floor_division_differ_for_negative_values(apply):
    assert apply(lambda value: numeric.truncating_divide(value, 3), [-4, 5]) == [-1, 1]
    assert apply(lambda value: numeric.floor_divide(value, 3), [-4, 5]) == [-2, 1]


def test_bucketize_upper_bounds_are_inclusive(apply):
    actual = apply(
        lambda value: labels.bucketize(value, (5, 12), "abc"), [5, 6, 12, 13, None]
    )
    assert actual == ["a", "b", "b", "c", None]
    with pytest.raises(ValueError):
        labels.bucketize(lit(1), (5, 12), "ab")


def test_map_values_returns_null_for_missing_key(apply):
    actual = apply(
        lambda value: labels.map_values(value, {"low": 0}), ["low", "Low", None]
    )
    assert actual == [0, None, None]


def test_timestamp_arithmetic_ignores_dst_gap(apply):
    before_gap = datetime(2025, 3, 9, 1, 59)
    in_gap = datetime(2025, 3, 9, 2, 0, 30)
    assert apply(clock.add_minutes, [before_gap], [1.5]) == [in_gap]
    assert apply(clock.seconds_between, [before_gap], [datetime(2025, 3, 9, 3)]) == [
        3660
    ]
    assert apply(clock.timestamp_at, [before_gap.date()], [2], [5]) == [
        datetime(2025, 3, 9, 2, 5)
    ]


def test_epoch_hour_round_trip(apply):
    days = [date(1969, 12, 31), date(2025, 3, 9)]
    actual = apply(
        lambda *args: clock.from_epoch_hour(clock.to_epoch_hour(*args)), days, [23, 2]
    )
    assert actual == [datetime(1969, 12, 31, 23), datetime(2025, 3, 9, 2)]


def test_weeks_run_from_monday_to_sunday(apply):
    days = [date(2025, 3, day) for day in (7, 8, 9, 10)]
    assert apply(clock.is_weekend, days) == [False, True, True, False]
    assert apply(clock.week_start, days) == [date(2025, 3, 3)] * 3 + [date(2025, 3, 10)]


def test_date_range_includes_both_endpoints(apply):
    (days,) = apply(clock.date_range, [date(2025, 6, 1)])
    assert (len(days), days[0], days[-1]) == (91, date(2025, 3, 3), date(2025, 6, 1))
