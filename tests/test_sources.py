import itertools
import os
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from shelfclock.delivery.jobs import breach_rate_by_store
from shelfclock.schema import CUSTOMERS, ORDERS, STORED_TABLES, STORES
from shelfclock.session import create_literal_df
from shelfclock.sources import database, parquet
from shelfclock.sources.batch_tables import AppendTable, UpsertTable
from shelfclock.sources.catalog import create_tables, run_sql
from shelfclock.sources.database import Database
from shelfclock.sources.dataset import Dataset
from shelfclock.sources.filesystem import exists
from shelfclock.sources.sql_scripts import StatementFailed, run_script, split_statements
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import to_dataframe, order


def test_database_append_is_idempotent_when_task_retries_after_commit(
    spark, monkeypatch
):
    db = Database.embedded(spark)
    customers_df = to_dataframe(spark, CUSTOMERS, [{}] * 6)
    db.create(CUSTOMERS)

    def writer_with_partial_commit(self, df, table):
        monkeypatch.undo()
        self.append(table, customers_df.filter("customer_id < 3"))
        return self._writer(df.coalesce(1), table)

    monkeypatch.setattr(Database, "_writer", writer_with_partial_commit)
    db.append(CUSTOMERS, customers_df)
    assert_rows(db.read(CUSTOMERS), collect_rows(customers_df))


def test_database_rejects_duplicate_key(spark):
    db = Database.embedded(spark)
    db.create(CUSTOMERS)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        db.append(
            CUSTOMERS,
            to_dataframe(spark, CUSTOMERS, [{"customer_id": 1}] * 2).coalesce(1),
        )


def test_database_enforces_length_check_and_foreign_key_constraints(spark):
    db = Database.embedded(spark)
    for table in STORED_TABLES:
        db.create(table, references=True)
    db.execute(f"INSERT INTO customers VALUES (1, '{'🍞' * 50}'), (2, NULL)")
    for invalid_insert in (
        f"customers VALUES (3, '{'x' * 51}')",
        "riders VALUES (1, 77, NULL)",
        "weather_traffic_flags VALUES (1, NULL, NULL, 24, NULL, NULL)",
        "weather_traffic_flags VALUES (1, NULL, NULL, NULL, 'jam', NULL)",
        "weather_traffic_flags VALUES (1, NULL, NULL, NULL, 'low ', NULL)",
    ):
        with pytest.raises(Py4JJavaError, match="constraint"):
            db.execute(f"INSERT INTO {invalid_insert}")
    postgres_db = Database(spark, "jdbc:postgresql:shop")
    assert postgres_db._declaration("city", True, "") == '"city" VARCHAR(50)'


def test_table_existence_check_raises_for_unreachable_database(spark):
    with pytest.raises(Py4JJavaError):
        Database(spark, "jdbc:example://nowhere").has(ORDERS)


def test_database_repr_hides_credentials(spark):
    # Dummy password, used only in this test.
    db = Database(spark, "jdbc:example://host?password=sesame", {"password": "sesame"})
    assert "sesame" not in repr(db)


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(database, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="JDBC url"):
        Database.embedded(spark)


def test_materialize_writes_to_shared_folder(spark):
    files = parquet.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    temp_df = parquet.materialize(spark.range(3))
    output_path = str(tmp_path / "own")
    files = temp_df.inputFiles()
    parquet.release_materialized(
        temp_df, temp_df, parquet.write_table(temp_df, output_path)
    )
    assert (
        not any(exists(spark, file) for file in files)
        and spark.read.parquet(output_path).count() == 3
    )


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(parquet, "SHARED_FOLDER_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(parquet, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="all executors share"):
        parquet.get_shared_folder(spark)


def test_new_catalog_tables_are_empty_and_match_schema(spark, tmp_path):
    create_tables(Dataset(spark, str(tmp_path)), "fresh")
    for table in STORED_TABLES:
        table_df = spark.table(f"fresh.{table.name}")
        assert table_df.schema == table.schema and table_df.isEmpty()


def test_catalog_resolves_relative_dataset_path(spark, messy, messy_dir):
    tables = create_tables(
        Dataset(spark, os.path.relpath(messy_dir)), "relative", [ORDERS]
    )
    assert tables.orders.count() == len(messy[ORDERS])


def test_run_sql_supports_table_aliases_and_postgres_syntax(spark, messy, messy_dir):
    query = """WITH hours AS (SELECT order_time::date, EXTRACT(HOUR FROM order_time) FROM orders)
              SELECT count(*) FROM hours"""
    count_df = run_sql(Dataset(spark, messy_dir), query, aliases={"orders": ORDERS})
    assert_rows(count_df, [(len(messy[ORDERS]),)])


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        r"SELECT 'a;''b\';', r'\', `c;` -- d; it's" + "\n",
        ' /* e; /* f; */ g; */ SELECT "h;"',
        "SELECT 1",
    ]
    for separator in (";", ";;", "; -- nothing\n; /* at all */ ;"):
        assert list(split_statements(separator.join(statements))) == statements
        assert list(split_statements(separator.join([*statements, "\n"]))) == statements


def test_run_script_preserves_row_order_and_reports_failed_statement(spark, messy_dir):
    script = """CREATE OR REPLACE TEMP VIEW numbers AS SELECT id FROM range(0, 500, 1, 4);
                SELECT id AS n, NULL AS n FROM numbers ORDER BY id % 2, id DESC"""
    _, result = run_script(Dataset(spark, messy_dir), script)
    expected = [(n, None) for n in (*range(498, -1, -2), *range(499, 0, -2))]
    assert result.rows().columns == ["n", "n"] and result.rows().collect() == expected
    with pytest.raises(StatementFailed, match="statement 2 "):
        run_script(
            Dataset(spark, messy_dir), "SELECT 1; SELECT 1 / id FROM range(2); nonsense"
        )


def test_read_skips_uncommitted_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    table.append(spark.range(5, 6), 1)
    assert_rows(table.read(before=1), [(0,), (1,)])
    next(tmp_path.glob("_finished/1_*")).unlink()
    assert_rows(table.read(), [(0,), (1,)])


def test_upserts_and_deletes_persist_across_snapshots_and_replays(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], max_changes=1)
    expected = {}
    for batch_id, changes in enumerate(
        [{1: 1, None: 1}, {1: 0, 2: 2}, {None: 3}, {1: 4, None: 0}]
    ):
        for _ in range(2):
            table.upsert(
                create_literal_df(spark, changes.items(), schema),
                batch_id,
                col("value") == 0,
            )
        assert_rows(table.read(before=batch_id), expected.items())
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        assert_rows(table.read(), expected.items())

    # Two consecutive incomplete snapshots must both be skipped.
    for pattern in ("snapshots/_finished/2_*", "snapshots/part=0/batch=2_*/part-*"):
        assert [file.unlink() for file in tmp_path.glob(pattern)]
    (tmp_path / "snapshots/part=0/batch=3_9_0").mkdir()
    assert_rows(table.read(), expected.items())


def test_batch_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "key int, value bigint"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], col("key") % 2, max_changes=0
    )
    table.upsert(create_literal_df(spark, [(1, 10), (2, 20), (3, 30)], schema), 0)
    unaffected_files = set(tmp_path.glob("*/part=0/*/*"))
    delta = create_literal_df(spark, [(1, 1)], schema)
    for batch_id in range(1, 5):
        totals = table.plus(delta, batch_id)
        assert totals.inputFiles() and all(
            "/part=1/" in file for file in totals.inputFiles()
        )
        table.upsert(totals, batch_id)
    assert set(tmp_path.glob("*/part=0/*/*")) == unaffected_files
    assert len(list(tmp_path.glob("snapshots/part=1/*"))) == 2
    assert_rows(table.read(), [(1, 14), (2, 20), (3, 30)])
    assert_rows(table.read(before=4), [(1, 13), (2, 20), (3, 30)])
