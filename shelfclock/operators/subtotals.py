"""Multi-level aggregation in a single pass, using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from shelfclock.functions.labels import map_values
from shelfclock.operators.joins import union_all
from shelfclock.session import create_literal_df


def subtotals(
    df: DataFrame,
    scopes: Mapping[str, Sequence[str]],
    *measures: Column,
    total_if_empty: bool = False,
) -> DataFrame:
    """Aggregate ``measures`` over each named grouping set in ``scopes``.

    The ``scope`` column names each row's grouping set, which distinguishes a rolled-up key from a
    null key value. With ``total_if_empty``, the grand total row is returned even for empty input.
    This adds a placeholder row of nulls, so measures must count a column rather than ``*``.
    """
    keys = list(
        dict.fromkeys(key for scope_keys in scopes.values() for key in scope_keys)
    )

    def grouping_id(scope_keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in scope_keys
        )

    flagged = df.withColumn("_real", lit(True))
    if total_if_empty:
        flagged = union_all(
            [flagged, create_literal_df(df.sparkSession, [[False]], "_real boolean")]
        )
    scope = map_values(
        F.grouping_id(),
        {grouping_id(scope_keys): name for name, scope_keys in scopes.items()},
    )
    should_keep = bool_or("_real") | (F.grouping_id() == grouping_id([]))
    totals = flagged.groupingSets(list(scopes.values()), *keys).agg(
        scope.alias("scope"), should_keep.alias("_wanted"), *measures
    )
    return totals.filter("_wanted").select(
        "scope", *totals.drop("scope", "_wanted").columns
    )
