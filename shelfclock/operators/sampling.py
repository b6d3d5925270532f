"""Deterministic sampling.

Randomness comes from hashing the seed with each row's key rather than from ``rand``, so samples
do not depend on partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from shelfclock.operators.joins import broadcast_if_small, join_summary
from shelfclock.operators.running import rank_within, running_totals
from shelfclock.sources.parquet import materialize

DEFAULT_SEED = 42


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the keys."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def weighted_sample(
    requests: DataFrame,
    candidates: DataFrame,
    candidate_key: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample candidates with replacement, with probability proportional to ``weight``.

    Each request specifies a number of ``draws`` and is identified by its other columns. The result
    has those columns, a 1-based ``draw_no`` and the sampled candidate's columns. Candidates
    without a positive weight are never sampled.

    Each candidate covers an interval of [0, 1). That range is split into as many equal-width
    buckets as there are candidates, so a draw finds its interval through an equi-join on the
    bucket, checking two candidates on average.
    """
    weight = col("weight").cast("decimal(28,9)")
    intervals = running_totals(
        candidates.filter(weight > 0), [], [candidate_key], {"_end": weight}
    )
    intervals = materialize(intervals)
    num_buckets, total_weight = intervals.agg(
        count("*"), F.max("_end").cast("double")
    ).first()
    intervals = intervals.withColumns(
        {
            "_from": (col("_end").cast("decimal(37,9)") - weight).cast("double")
            / total_weight,
            "_to": col("_end").cast("double") / total_weight,
        }
    )

    def bucket_id(col_name: str) -> Column:
        return floor(col(col_name) * num_buckets)

    request_keys = requests.drop("draws").columns
    draws = (
        requests.filter(col("draws") > 0)
        .withColumn("draw_no", explode(sequence(lit(1), col("draws").cast("int"))))
        .withColumn("_point", hash_uniform(seed, *request_keys, "draw_no"))
        .withColumn("_cell", bucket_id("_point"))
    )
    intervals = intervals.withColumn(
        "_cell", explode(sequence(bucket_id("_from"), bucket_id("_to")))
    )
    return (
        draws.join(broadcast_if_small(intervals), "_cell")
        .filter((col("_point") >= col("_from")) & (col("_point") < col("_to")))
        .select(*request_keys, "draw_no", *candidates.columns)
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` rows from each stratum, uniformly and without replacement.

    Adds a 1-based ``pick_no``, ``stratum_rows`` and a ``sample_weight`` for estimating totals.
    """
    random_order = [hash_uniform(seed, key), key]
    if size <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark also applies the limit in each task before the shuffle.
        window = Window.partitionBy(*strata).orderBy(random_order)
        ranked = df.withColumn("pick_no", row_number().over(window))
    else:
        ranked = rank_within(df, "pick_no", strata, random_order)
    sampled = ranked.filter(col("pick_no") <= size)
    stratum_sizes = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    return join_summary(sampled, stratum_sizes, strata).withColumn(
        "sample_weight", col("stratum_rows") / least("stratum_rows", lit(size))
    )
