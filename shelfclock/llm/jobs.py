"""Corpus processing jobs. Each applies one operator to a full table in a data directory."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    xxhash64,
)

from shelfclock.llm.language_model import LanguageModel, SubwordCorpus
from shelfclock.llm.license_catalog import standard_licenses
from shelfclock.llm.licenses import scan_licenses
from shelfclock.llm.mixing import DocumentMix, round_robin_weights, mix_sources
from shelfclock.llm.neighbours import VantageIndex
from shelfclock.llm.packing import split_into_pieces, pack_pieces
from shelfclock.llm.quality import evaluate_quality
from shelfclock.llm.selection import DOCUMENT_KEYS
from shelfclock.llm.sharding import assign_shards, build_edges_by_key
from shelfclock.llm.simhash import near_duplicate_groups
from shelfclock.llm.text import text_or_empty
from shelfclock.llm.token_counts import count_tokens, read_pieces
from shelfclock.llm.word_baseline import compute_baseline_scores
from shelfclock.operators.joins import join_summary
from shelfclock.sources.parquet import materialize

SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_reference_sql(name: str) -> str:
    """Read the DuckDB reference query in ``sql/`` that defines a job's exact-match columns."""
    return files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def build_training_mix(docs: DataFrame) -> DocumentMix:
    """Build a mix of 1.5x the corpus, with round-robin weights 5, 2, 1 and at most two passes."""
    return mix_sources(docs, round_robin_weights(5, 2, 1), budget=1.5, max_passes=2)


def build_packing_manifest(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return the packed location of each document piece, with a checksum replacing its token ids."""
    pieces = split_into_pieces(docs, END_OF_DOCUMENT_ID, vocabulary=vocabulary)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it passes the filter, and any failed rules."""
    n_words = col("n_words")
    return evaluate_quality(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ((n_words < 50) | (2 * col("n_repeat_words") > n_words)).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, sf_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample the training mix and count the words taken from each document."""
    sampled = build_training_mix(read_table(spark, sf_dir)).taken()
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the location of each piece."""
    return build_packing_manifest(read_table(spark, sf_dir), vocabulary)


def language_model_scores(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Train a model on 6/7 of the documents, then score all with it and a word-count baseline."""
    docs = read_table(spark, sf_dir)
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    baseline = compute_baseline_scores(docs, held_out)
    corpus = SubwordCorpus.tokenize(docs, held_out, vocabulary=vocabulary)
    scores = LanguageModel.train(corpus).score(corpus)
    return join_summary(scores, baseline, DOCUMENT_KEYS).select(
        *baseline.drop("content_key").columns, "score", "n_subwords"
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the license each document matches in full, if any, and the notices it contains."""
    findings = scan_licenses(read_table(spark, sf_dir), standard_licenses(spark))
    return findings.withColumn("licenses", array_join("licenses", ","))


def token_counts(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the tokens a unigram tokenizer would produce for each document."""
    return count_tokens(read_table(spark, sf_dir), read_pieces(vocabulary))


def balanced_shards(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of near-equal byte size, co-locating identical texts."""
    text_bytes = text_or_empty().cast("binary")
    doc_sizes = materialize(
        read_table(spark, sf_dir).select(
            "doc_id",
            (length(text_bytes).cast("long") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            xxhash64(text_bytes).alias("text_hash"),
        )
    )
    return assign_shards(
        doc_sizes.drop("text_hash"), build_edges_by_key(doc_sizes, "text_hash"), shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_neighbours(
    spark: SparkSession, sf_dir: str, k: int = 5, relaxation: float = 2.0
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest to each one whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return VantageIndex.build(vectors).search(queries, k, relaxation)
