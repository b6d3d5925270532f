"""FIFO allocation: match the nth unit of supply to the nth unit of demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    lead,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shelfclock.operators.joins import join_summary, union_all
from shelfclock.operators.running import running_totals_split_by_skew
from shelfclock.operators.skew import materialize_with_sample
from shelfclock.sources.parquet import materialize

_SIDES = ("_supply", "_demand")


def match_units(
    supply: DataFrame, demand: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Allocate each group's supply to its demand, with both sorted by ``order_by``.

    Both inputs need the ``keys``, the ``order_by`` columns and a positive ``units``. Their other
    columns must uniquely identify a row and are passed through. The result has one row per
    supply/demand pair with the ``units`` allocated; unmet demand has null supply columns.

    There is no pairwise comparison. Each row covers an interval of its group's cumulative units,
    and a single sweep over the interval endpoints finds the overlaps. Hot groups are swept in
    blocks with equal numbers of endpoints, so the cost is independent of the quantities.
    """

    def pack_payload(df: DataFrame, side: str) -> DataFrame:
        shared_cols = [*keys, *order_by, "units"]
        return df.select(
            *shared_cols, struct(df.drop(*shared_cols).columns).alias(side)
        )

    combined = union_all(
        [pack_payload(supply, "_supply"), pack_payload(demand, "_demand")]
    )
    materialized, sample = materialize_with_sample(combined)
    is_supply = col("_supply").isNotNull()
    units = col("units")
    regular_df, hot_df = running_totals_split_by_skew(
        materialized,
        keys,
        order_by,
        {"_supplied": when(is_supply, units), "_demanded": when(~is_supply, units)},
        sized_by=sample,
    )
    interval_end = when(is_supply, col("_supplied")).otherwise(col("_demanded"))
    matches = _match_intervals(regular_df.withColumn("_end", interval_end), keys)
    if hot_df is None:
        return matches
    return matches.unionByName(
        _match_intervals_by_block(hot_df.withColumn("_end", interval_end), keys)
    )


def _match_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _overlaps_to_allocations(_find_overlaps(intervals, keys), keys)


def _find_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sweep endpoints in descending order; each side's last row covers ``_start`` to ``_end``."""
    desc_window = Window.partitionBy(*keys).orderBy(desc("_end"))
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_sides = (
        last(side, ignorenulls=True).over(running_window).alias(side) for side in _SIDES
    )
    return intervals.select(
        *keys, *filled_sides, lead("_end").over(desc_window).alias("_start"), "_end"
    )


def _overlaps_to_allocations(overlaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    units = col("_end") - zeroifnull("_start")
    allocations = overlaps.filter(col("_demand").isNotNull() & (units > 0))
    return allocations.select(*keys, "_supply.*", "_demand.*", units.alias("units"))


def _match_intervals_by_block(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sweep each block independently, then fill in intervals that cross block boundaries."""
    partitioned = intervals.select(*keys, *_SIDES, "_end").repartitionByRange(
        *keys, "_end"
    )
    blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    block_col = "_block"
    desc_window = Window.partitionBy(*keys).orderBy(desc(block_col))
    higher_blocks = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    first_per_side = (
        min_by(side, when(isnotnull(side), col("_end"))) for side in _SIDES
    )
    carry = struct(
        *(
            last(side, ignorenulls=True).over(higher_blocks).alias(side)
            for side in _SIDES
        ),
        lead("_end").over(desc_window).alias("_start"),
    )
    boundaries = blocks.groupBy(*keys, block_col).agg(*first_per_side, F.max("_end"))
    carries = boundaries.toDF(*keys, block_col, *_SIDES, "_end").select(
        *keys, block_col, carry.alias("_carry")
    )
    # Safe to broadcast: at most one row per block plus one per hot group, both bounded by the
    # task count.
    joined = join_summary(
        _find_overlaps(blocks, [*keys, block_col]),
        broadcast(carries),
        [*keys, block_col],
    )
    filled_cols = {
        name: coalesce(name, f"_carry.{name}") for name in (*_SIDES, "_start")
    }
    return _overlaps_to_allocations(joined.withColumns(filled_cols), keys)
