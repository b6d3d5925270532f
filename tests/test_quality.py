from shelfclock.quality import constraints, jobs
from shelfclock.schema import CUSTOMERS, READINGS, RIDERS, STORES
from tests.support.compare import assert_rows
from tests.support.tables import to_dataframe, write_tables

READING_ROWS = [
    {"hour": 0, "traffic_level": "high", "weather": "🌧" * 20},
    {"hour": 23},
    {"hour": -1, "traffic_level": "High"},
    {"hour": 24, "zone": "z" * 51},
]


def test_reports_each_limit_violation(spark):
    assert_rows(
        constraints.find_limit_violations(
            to_dataframe(spark, READINGS, READING_ROWS), READINGS
        ),
        [
            (3, "hour", "out_of_range"),
            (3, "traffic_level", "not_allowed"),
            (4, "hour", "out_of_range"),
            (4, "zone", "too_long"),
        ],
    )


def test_table_without_limits_has_no_violations(spark):
    assert_rows(
        constraints.find_limit_violations(to_dataframe(spark, RIDERS, [{}]), RIDERS), []
    )


def test_summary_counts_failing_rows_per_constraint(spark, tmp_path):
    tables = {
        CUSTOMERS: [{"customer_id": key} for key in (1, 1, 2, None)],
        STORES: [{}],
        RIDERS: [{"store_id": store} for store in (1, 99, 99, None)],
        READINGS: READING_ROWS,
    }
    summary = jobs.constraint_summary(spark, write_tables(tmp_path, tables)).collect()
    # 8 primary keys, 8 foreign keys, 9 length checks, 1 range check and 1 allowed-values check.
    assert len(summary) == 27
    assert {tuple(row) for row in summary if row.failing_rows} == {
        ("customers", "customer_id", "null_or_repeated_key", 3),
        ("riders", "store_id", "missing_parent", 2),
        ("weather_traffic_flags", "hour", "out_of_range", 2),
        ("weather_traffic_flags", "traffic_level", "not_allowed", 1),
        ("weather_traffic_flags", "zone", "too_long", 1),
    }
