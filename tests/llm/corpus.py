"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfclock.llm.jobs import read_reference_sql
from tests.support.compare import assert_rows, collect_rows

# Column names the operators use themselves, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "row rows times document content_key fingerprint root size end block shard slot offset length "
    "ids kept counts n_words n_tokens round digest license lines position radius above turns branch"
).split()

_STOP_WORDS = ("the", "of", "and", "Der", "Ünd", "à")


def generate_text(seed: int, num_words: int) -> str:
    """Generate lines of random words mixed with stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        random_word = "".join(rng.choices("aeinorstlé", k=rng.randint(3, 9)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.25 else random_word

    return "".join(
        generate_word() + ("\n" if rng.random() < 0.08 else " ")
        for _ in range(num_words)
    )


def edge_case_documents(long_doc_words: int = 40_000) -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, duplicates, and empty and very long texts."""
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\n\x0b\x0c\r", None),
        (4, "One", "books"),
        (
            5,
            "a\xa0b \u2003c\x1fd İ 😀 <|endoftext|>  \uffff it's\r\n\r\n  x  ",
            "books",
        ),
        (6, generate_text(1, long_doc_words), "web"),
        (7, "z" * 3000 + " " * 3000 + "z", "web"),
        (8, generate_text(2, 90), "code"),
        (8, generate_text(2, 90), "code"),
        (8, generate_text(3, 70), None),
        (None, generate_text(4, 60), "web"),
        (None, generate_text(5, 80), "code"),
        (-(2**63), generate_text(6, 55), "Web"),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame, adding any ``CLASHING_COLUMNS`` not in the schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    extra_columns = [
        lit("clash").alias(name)
        for name in CLASHING_COLUMNS
        if name not in struct_type.names
    ]
    return df.repartition(2).select("*", *extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string, source string")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that ``result`` matches the packaged reference SQL on every column the SQL returns."""
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        expected = connection.sql(read_reference_sql(query_name)).to_arrow_table()
    assert_rows(result.select(expected.column_names), collect_rows(expected))
