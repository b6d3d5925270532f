"""Dense grids, for results that need a row for every combination, even those without data."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, datediff, explode, lit, pmod, sequence

from shelfclock.functions.clock import HOURS_PER_DAY, date_literal, date_range
from shelfclock.operators.joins import measure
from shelfclock.operators.skew import (
    get_shuffle_partitions,
    repartition_for_parallelism,
)

# A join side up to this size is broadcast.
MAX_SMALL_SIDE_BYTES = 1 << 20
# Tiles are hash-partitioned, so each task needs several for the load to balance.
_TILES_PER_TASK = 8


def tiled_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join ``left`` and ``right``, for cases that need the full Cartesian product.

    The product is split into near-square tiles and computed as an equi-join on the tile, which
    balances the output across tasks. If one side is measured to be small, a single tile is used:
    that side is broadcast and the other is repartitioned.
    """
    sizes = [(*measure(side), side) for side in (left, right)]
    (small_count, small_bytes, small_df), (large_count, _, large_df) = sorted(
        sizes, key=lambda size: size[1]
    )
    can_broadcast = small_bytes <= MAX_SMALL_SIDE_BYTES
    num_tiles = (
        1
        if can_broadcast
        else _TILES_PER_TASK * get_shuffle_partitions(left.sparkSession)
    )
    row_tiles = min(
        math.ceil(math.sqrt(num_tiles * max(1, large_count) / max(1, small_count))),
        num_tiles,
    )
    col_tiles = num_tiles // row_tiles
    tile_keys = ["_down", "_across"]

    def with_tile_keys(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.select(
            "*",
            pmod(F.hash(*df.columns), lit(num_buckets)).alias(hash_col),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
        )

    large_tiled = with_tile_keys(large_df, "_down", row_tiles, "_across", col_tiles)
    small_tiled = with_tile_keys(small_df, "_across", col_tiles, "_down", row_tiles)
    if can_broadcast:
        grid = repartition_for_parallelism(large_tiled, *large_df.columns).join(
            broadcast(small_tiled), tile_keys
        )
    else:
        grid = repartition_for_parallelism(large_tiled, *tile_keys).join(
            repartition_for_parallelism(small_tiled, *tile_keys).hint("merge"),
            tile_keys,
        )
    return grid.select(*left.columns, *right.columns)


def expand_hourly(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Repeat each row for every ``date`` and ``hour`` in a range. Empty if the range is unset."""
    start_date = date_literal(start)
    end_date = date_literal(end)
    return (
        repartition_for_parallelism(df, *df.columns)
        .withColumn(
            "date", explode(date_range(end_date, datediff(end_date, start_date)))
        )
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
    )
