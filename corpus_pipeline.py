"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Intermediate results are materialized as
Parquet in the shared folder, so losing an executor only recomputes part of a single stage.

All stages process texts of any length without truncation and return empty output for empty input.
All but the last preserve every input column, regardless of its name.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfclock.llm import jobs
from shelfclock.llm.quality import filter_passing_documents
from shelfclock.llm.simhash import drop_near_duplicates
from shelfclock.sources.parquet import materialize, release_materialized


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Thresholds are inclusive. IDs are ignored, and duplicate rows are all kept or all dropped.
    """
    return filter_passing_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates.

    Null IDs sort last, ties are broken by a hash of the text, and identical rows are kept once.
    Null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_DIFFERING_BITS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the training mix; copies keep their ID.

    A null source is treated as its own source, and null or empty texts are never sampled. Rows
    with null or duplicate IDs are treated as separate documents.
    """
    return jobs.build_training_mix(docs).whole_documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk a position in a sequence, including those of duplicate and null-ID rows.

    A null or empty text counts as a single one-token chunk. Equal-length chunks are ordered by ID.
    """
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    df = jobs.read_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = df
        df = materialize(stage(spark, df, sf_dir))
        release_materialized(previous_df)
    return df
