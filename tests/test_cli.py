import pytest

from shelfclock.cli import main
from shelfclock.schema import ITEMS, ORDERS, PRODUCTS
from tests.support.tables import order


def test_sql_command_applies_conf_and_prints_result(spark, messy_dir, tmp_path, capsys):
    (tmp_path / "count.sql").write_text(
        "-- All orders.\nSELECT count(*) AS n FROM orders;\n"
    )
    main(
        [
            "sql",
            str(tmp_path / "count.sql"),
            messy_dir,
            "--conf",
            "spark.example.flag=true",
        ]
    )
    assert spark.conf.get("spark.example.flag") == "true"
    assert "|400|" in capsys.readouterr().out


def test_sql_command_saves_each_result_to_numbered_directory(
    spark, messy_dir, tmp_path
):
    (tmp_path / "three.sql").write_text(
        "FROM orders;\n-- Next; riders\nFROM riders;\nSELECT ';'"
    )
    main(
        ["sql", str(tmp_path / "three.sql"), messy_dir, "--save", str(tmp_path / "out")]
    )
    saved_dfs = [
        spark.read.parquet(f"{tmp_path}/out/statement_{number}") for number in (1, 2, 3)
    ]
    assert [df.count() for df in saved_dfs] == [400, 12, 1]
