"""Tests for skewed corpora, where duplicates of one text make up a large share of the rows."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from shelfclock.llm import selection
from shelfclock.llm.selection import content_key, replicate_documents
from shelfclock.llm.sharding import assign_shards, build_edges_by_key
from shelfclock.llm.simhash import near_duplicate_groups
from shelfclock.operators import skew
from tests.llm.corpus import make_documents_df, generate_text
from tests.support.compare import assert_rows
from tests.support.plans import get_query_plan


def test_hot_duplicate_group_is_salted_and_stays_one_component(spark, as_if_large):
    original_ids = [0 if n < 20 else n for n in range(50)]
    rows = [
        (n, generate_text(original_id, 80))
        for n, original_id in enumerate(original_ids)
    ]
    groups = near_duplicate_groups(make_documents_df(spark, rows))
    assert_rows(groups.select("doc_id", "component_id"), list(enumerate(original_ids)))
    assert "_salt" in get_query_plan(groups)


def test_salting_hot_key_preserves_shard_assignments(spark, monkeypatch):
    docs = spark.range(60).selectExpr(
        "id AS doc_id", "1 AS size", "if(id < 20, 0, id) AS text_no"
    )

    def collect_shards() -> list:
        return sorted(
            assign_shards(
                docs, build_edges_by_key(docs, "text_no"), 2, max_rounds=1
            ).collect()
        )

    unsalted = collect_shards()
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    assert "_salt" in get_query_plan(build_edges_by_key(docs, "text_no"))
    assert (
        collect_shards() == unsalted and len({row.shard for row in unsalted[:20]}) == 1
    )


def test_hot_row_replication_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(selection, "_COPIES_PER_LOT", 7)
    docs = make_documents_df(spark, [(None, "again")] * 30 + [(1, "once")])
    copy_counts = docs.select("doc_id", content_key(), lit(2).alias("times"))
    replicated = replicate_documents(docs, content_key(), copy_counts, F.sum)
    actual = replicated.select("text", spark_partition_id()).collect()
    assert Counter(text for text, _ in actual) == {"again": 60, "once": 2}
    assert len({partition_id for text, partition_id in actual if text == "again"}) > 1
