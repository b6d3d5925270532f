"""Streaming jobs must match their batch equivalents regardless of arrival order or restarts."""

from datetime import timedelta
from pathlib import Path

import pytest

from shelfclock import schema
from shelfclock.schema import CSV_LINES, CUSTOMERS, ORDERS, UPDATES
from shelfclock.sources.dataset import Dataset
from shelfclock.streaming import jobs
from shelfclock.streaming.intake import CsvIngestion
from shelfclock.streaming.shifts import RiderShifts
from tests.support.compare import assert_rows
from tests.support.tables import NOON, make_csv_line_rows, append_file, order

FEEDS = {
    "stream_csv_intake": [CSV_LINES],
    "stream_update_archive": [UPDATES],
    "stream_breach_rate_by_store": [UPDATES],
    "stream_breach_rate_by_traffic": [ORDERS, schema.READINGS],
    "stream_load_alerts": [UPDATES],
    "stream_overdue_alerts": [UPDATES],
    "stream_stock_balance": [schema.RESTOCKS, schema.ITEMS],
    "stream_rider_shifts": [ORDERS],
}
NUM_BATCHES = 3


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch writes its tables but before its checkpoint commit."""
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def minutes(offset: int):
    return NOON + timedelta(minutes=offset)


def update(update_id: int, sent_minute: int, state: dict, order_id: int = 1) -> dict:
    timestamps = {
        "changed_at": minutes(sent_minute),
        "received_at": minutes(sent_minute),
    }
    return {**state, **timestamps, "update_id": update_id, "order_id": order_id}


def test_correction_retracts_breach_and_drops_empty_store(spark, tmp_path):
    def process_update(message: dict):
        append_file(tmp_path, UPDATES, [message])
        return jobs.stream_breach_rate_by_store(spark, str(tmp_path), str(tmp_path))

    assert_rows(process_update(update(2, 30, order(minutes=20))), [(1, 1, 0, 1, 100)])
    assert_rows(
        process_update(update(3, 40, order(store_id=None))), [(None, 1, 0, 0, 0)]
    )
    assert_rows(process_update(update(1, 0, order(minutes=None))), [(None, 1, 0, 0, 0)])


def test_overdue_alert_fires_on_event_time_and_can_be_retracted(spark, tmp_path):
    def process_update(message: dict):
        append_file(tmp_path, UPDATES, [message])
        return jobs.stream_overdue_alerts(spark, str(tmp_path), str(tmp_path))

    assert_rows(process_update(update(1, 15, order(minutes=None))), [])
    assert_rows(
        process_update(update(2, 16, {}, order_id=2)), [(1, 1, minutes(15), None)]
    )
    assert_rows(process_update(update(3, 15, order())), [])


def test_late_arriving_order_merges_two_shifts_in_running_stream(spark, tmp_path):
    append_file(
        tmp_path,
        ORDERS,
        [order(minutes(0), rider_id=7), order(minutes(240), rider_id=7)],
    )
    shifts = RiderShifts(spark, str(tmp_path / "shifts"))
    query = shifts.start(
        Dataset(spark, str(tmp_path)).stream(ORDERS), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert shifts.read().count() == 2
        append_file(
            tmp_path, ORDERS, [order(minutes(120), minutes=20, rider_id=7, order_id=3)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(shifts.read(), [(7, minutes(0), minutes(240), 3, 1)])


def test_csv_lines_are_quarantined_until_header_arrives(spark, tmp_path):
    header, *lines = make_csv_line_rows(
        "customers", "city,customer_id\nAshby,12.0\nBrook,twelve\nshort"
    )
    ingestion = CsvIngestion(spark, str(tmp_path / "intake"))

    def ingest_lines(new_lines: list[dict]):
        append_file(
            tmp_path,
            CSV_LINES,
            [{**line, "line_id": line["line_no"]} for line in new_lines],
        )
        return ingestion.catch_up(Dataset(spark, str(tmp_path)).stream(CSV_LINES))

    assert_rows(ingest_lines(lines), [("customers", "a.csv", 3, 3, 0, 0)])
    assert ingestion.quarantine().count() == 3
    assert_rows(ingest_lines([header]), [("customers", "a.csv", 3, 1, 1, 1)])
    assert_rows(ingestion.staged(CUSTOMERS), [(12, "Ashby")])
    rejected_df = ingestion.quarantine().select("line_no", "reason")
    assert_rows(rejected_df, [(3, "invalid_field"), (4, "malformed")])


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    for name, line in (
        ("customers.csv", "1,Ashby"),
        ("customers week 2.CSV", "two,Brook"),
    ):
        (input_dir / name).write_text(f"customer_id,city\n{line}\n")
        summary_df = jobs.stream_csv_intake(
            spark, str(input_dir), str(tmp_path / "out")
        )
    assert_rows(
        summary_df.drop("file_name"),
        [("customers", 1, 0, 0, 1), ("customers", 1, 0, 1, 0)],
    )
