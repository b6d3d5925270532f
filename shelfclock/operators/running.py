"""Running totals and row numbers over groups of any size.

A window function sorts each group in a single task, which is cheapest as long as no group exceeds
the average partition size. Larger (hot) groups are range-partitioned on the full sort order into
blocks of similar size. Running totals are computed within each block and then offset by the totals
of the preceding blocks.

For groups bounded by the calendar, such as one row per day for a store, use ``cumulative_window``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from shelfclock.functions.numeric import sum_or_zero
from shelfclock.operators.joins import join_summary
from shelfclock.operators.skew import Sample, in_hot_group
from shelfclock.sources.parquet import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_POSITION_BITS = 33


def cumulative_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a window from a group's first row to the current row, for groups of bounded size."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``amounts``.

    ``order_by`` must be unique within a group. If ``keys`` is empty, the table is a single group.

    Detecting hot groups requires an extra scan, so ``df`` is materialized first. To avoid that,
    pass as ``sized_by`` a DataFrame that is cheap to scan and has similar group sizes.
    """
    if not keys:
        return running_totals_by_block(df, keys, order_by, amounts)
    regular_df, hot_df = running_totals_split_by_skew(
        df, keys, order_by, amounts, sized_by
    )
    return regular_df if hot_df is None else regular_df.unionByName(hot_df)


def running_totals_split_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    sized_by: DataFrame | Sample | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``running_totals`` separately for regular groups and hot groups (None if absent).

    Regular groups stay partitioned by ``keys``, so further per-group work needs no extra shuffle.
    """
    if sized_by is None:
        df = sized_by = materialize(df)
    is_hot = in_hot_group(sized_by, keys)
    totals = _window_totals(keys, order_by, amounts)
    if is_hot is None:
        return df.withColumns(totals), None
    hot_df = running_totals_by_block(df.filter(is_hot), keys, order_by, amounts)
    return df.filter(~is_hot).withColumns(totals), hot_df


def rank_within(
    df: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``."""
    return running_totals(df, keys, order_by, {name: lit(1)})


def assign_ids(df: DataFrame, name: str, order_by: Sequence[Column | str]) -> DataFrame:
    """Assign consecutive IDs starting at 1, using a single shuffle.

    If ``order_by`` is unique, the IDs do not depend on the input partitioning.
    """
    return number_rows(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), name
    )


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Number rows consecutively from 1 in their current order, without a shuffle."""
    position = monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1) + 1
    blocks = materialize(_with_block_id(df).withColumn(name, position))
    return _add_block_offsets(blocks, blocks, ["_table"], {name: lit(1)}).select(
        *df.columns, name
    )


def _window_totals(
    keys: Sequence[str], order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> dict[str, Column]:
    window = cumulative_window(keys, *order_by)
    return {
        name: F.sum(zeroifnull(amount)).over(window) for name, amount in amounts.items()
    }


def running_totals_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute ``running_totals`` for groups known to be large, splitting all of them into blocks."""
    blocks = materialize(_with_block_id(df.repartitionByRange(*keys, *order_by)))
    group_keys = list(keys) or ["_table"]
    totals = blocks.withColumns(
        _window_totals([*group_keys, "_block"], order_by, amounts)
    )
    return _add_block_offsets(totals, blocks, group_keys, amounts).select(
        *df.columns, *amounts
    )


def _with_block_id(df: DataFrame) -> DataFrame:
    """Add each row's block ID. Materialize the result, as every action resamples range bounds."""
    return df.withColumns({"_block": spark_partition_id(), "_table": lit(0)})


def _add_block_offsets(
    totals: DataFrame,
    blocks: DataFrame,
    group_keys: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Offset each block's running totals by the group's total over all preceding blocks."""
    preceding_blocks = Window.partitionBy(*group_keys).orderBy("_block")
    preceding_blocks = preceding_blocks.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocks.groupBy("_block", *group_keys)
        .agg(*(sum_or_zero(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(
            {f"_carry_{name}": F.sum(name).over(preceding_blocks) for name in amounts}
        )
        .drop(*amounts)
        .dropna(subset=[f"_carry_{name}" for name in amounts])
    )
    # Only a block's first group can start in an earlier block, so at most one row per block is
    # broadcast.
    joined = join_summary(totals, broadcast(offsets), ["_block", *group_keys], "left")
    return joined.withColumns(
        {name: col(name) + zeroifnull(f"_carry_{name}") for name in amounts}
    )
