"""Validate typed tables against the declared constraints, which Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfclock.functions.limits import broken_limits
from shelfclock.functions.numeric import sum_or_zero
from shelfclock.operators.joins import union_all
from shelfclock.quality.profile import per_table
from shelfclock.schema import DOMAINS, Table


def find_key_violations(
    df: DataFrame, key: str, *agg_exprs: Column, within: tuple[str, ...] = ()
) -> DataFrame:
    """Return null or duplicate values of a candidate primary key, with their count in ``rows``."""
    return (
        df.groupBy(*within, key)
        .agg(F.count("*").alias("rows"), *agg_exprs)
        .filter(col(key).isNull() | (col("rows") > 1))
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null ``key`` has no match in the parent."""
    return child_df.filter(col(key).isNotNull()).join(
        parent_df.select(key), key, "left_anti"
    )


def find_limit_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per length, range or allowed-value violation, with the source row's key."""
    checks = [
        when(
            condition,
            struct(lit(name).alias("column_name"), lit(problem).alias("problem")),
        )
        for (name, problem), condition in _limit_violation_conditions(table).items()
    ]
    # The cast gives the array a type when the table declares no limits.
    violations = array(checks).cast("array<struct<column_name:string,problem:string>>")
    return df.select(col(table.key).alias("row_key"), inline(array_compact(violations)))


def check_value_limits(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Run ``find_limit_violations`` on each table and combine the results."""
    return per_table(tables, lambda table, df: find_limit_violations(df, table))


def check_foreign_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return every foreign key value that has no parent row. Violations do not cascade."""
    return union_all(
        find_orphans(df, tables[parent], parent.key).select(
            lit(table.name).alias("child_table"),
            col(table.key).alias("child_key"),
            lit(parent.key).alias("column_name"),
            col(parent.key).alias("missing_id"),
        )
        for table, df in tables.items()
        for parent in table.parents
    )


def summarize_constraints(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the failing rows for every declared constraint, including constraints with none."""

    def build_metric(column: str, problem: str, count: Column) -> Column:
        return struct(
            lit(column).alias("column_name"),
            lit(problem).alias("problem"),
            count.alias("failing_rows"),
        )

    def aggregate_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
        return df.agg(array(*metrics).alias("tallies")).select(inline("tallies"))

    def summarize_table(table: Table, df: DataFrame) -> DataFrame:
        key_metric = build_metric(
            table.key, "null_or_repeated_key", sum_or_zero("rows")
        )
        summaries = [aggregate_metrics(find_key_violations(df, table.key), key_metric)]
        for parent in table.parents:
            orphans_df = find_orphans(
                df.groupBy(parent.key).count(), tables[parent], parent.key
            )
            summaries.append(
                aggregate_metrics(
                    orphans_df,
                    build_metric(parent.key, "missing_parent", sum_or_zero("count")),
                )
            )
        limit_metrics = [
            build_metric(*limit, count_if(condition))
            for limit, condition in _limit_violation_conditions(table).items()
        ]
        if limit_metrics:
            summaries.append(aggregate_metrics(df, *limit_metrics))
        return union_all(summaries)

    return per_table(tables, summarize_table)


def _limit_violation_conditions(table: Table) -> dict[tuple[str, str], Column]:
    """Return the violation condition for each of a table's limits, keyed by (column, problem)."""
    return {
        (name, problem): condition
        for name in table.columns
        for problem, condition in broken_limits(col(name), DOMAINS[name]).items()
    }
