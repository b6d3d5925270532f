"""Run the statements of a SQL script sequentially and materialize each result."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from shelfclock.operators.joins import union_all
from shelfclock.operators.running import number_rows
from shelfclock.schema import Table
from shelfclock.sources.catalog import create_views
from shelfclock.sources.dataset import Dataset
from shelfclock.sources.parquet import read_tables

# Matches a raw string, string literal, quoted identifier, line comment, block comment opener or
# any other single character.
_TOKEN = re.compile(
    r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\r\n]*|/\*|.""",
    re.DOTALL,
)
_COMMENT_MARK = re.compile(r"/\*|\*/")
_CELLS_SCHEMA = "statement_no int, row_no bigint, column_name string, cell_text string"


class StatementFailed(RuntimeError):
    """Raised when a statement in a script fails. The remaining statements are not run."""


@dataclass(frozen=True)
class Result:
    """A statement's materialized result, stored by position as ``columns`` may have duplicates."""

    number: int
    columns: list[str]
    stored: DataFrame

    def rows(self) -> DataFrame:
        """Return the result with its original column names, types and row order."""
        return self.stored.orderBy("row_no").drop("row_no").toDF(*self.columns)

    def cells(self) -> DataFrame:
        """Unpivot the result to one row per cell, with values cast to strings."""
        cells = [
            struct(
                lit(name).alias("column_name"),
                F.col(col).cast("string").alias("cell_text"),
            )
            for name, col in zip(self.columns, self.stored.columns)
        ]
        statement_no = lit(self.number).alias("statement_no")
        return self.stored.select(statement_no, "row_no", inline(array(cells)))


def split_statements(script: str) -> Iterator[str]:
    """Split a script on semicolons outside quotes and comments, skipping empty statements."""
    start = pos = 0
    is_blank = True
    while token := _TOKEN.match(script, pos):
        pos = token.end()
        if token[0] == ";":
            if not is_blank:
                yield script[start : pos - 1]
            start, is_blank = pos, True
        elif token[0] == "/*" and (end := _find_comment_end(script, token.start())):
            pos = end
        elif not token[0].isspace() and not token[0].startswith("--"):
            is_blank = False
    if not is_blank:
        yield script[start:]


def run_script(
    dataset: Dataset, script: str, aliases: Mapping[str, Table] | None = None
) -> list[Result]:
    """Run each statement eagerly and in order against the views from ``create_views``."""
    create_views(dataset, aliases)
    results = []
    for statement_no, statement in enumerate(split_statements(script), 1):
        try:
            df = dataset.spark.sql(statement)
            positional_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
            results.append(
                Result(statement_no, df.columns, number_rows(positional_df, "row_no"))
            )
        except (PySparkException, Py4JJavaError) as error:
            raise StatementFailed(
                f"statement {statement_no} failed: {error}"
            ) from error
    return results


def results_to_cells(spark: SparkSession, results: Iterable[Result]) -> DataFrame:
    """Union the cells of all results into one DataFrame."""
    cell_dfs = (result.cells() for result in results if result.columns)
    return union_all([read_tables(spark, [], _CELLS_SCHEMA), *cell_dfs])


def _find_comment_end(script: str, start: int) -> int | None:
    """Return the end offset of a possibly nested block comment, or None if it is unterminated."""
    depth = 0
    for delimiter in _COMMENT_MARK.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    return None
