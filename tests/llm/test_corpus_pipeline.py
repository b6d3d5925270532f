from collections import Counter

import corpus_pipeline
from shelfclock.sources.parquet import materialize
from tests.llm.corpus import make_documents_df, edge_case_documents, generate_text


def test_each_stage_processes_full_output_of_previous_stage(spark):
    rows = [
        (n, generate_text(n, 300), "web" if n % 2 else "books") for n in range(100, 140)
    ]
    rows += [
        *edge_case_documents(3000),
        (200, generate_text(100, 300)),
        (201, generate_text(1, 3000) + " more"),
    ]
    docs, id_counts_by_stage = make_documents_df(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered, deduplicated, mixed = id_counts_by_stage
    assert Counter(row[0] for row in rows) - filtered == Counter([1, 2, 3, 4, 5, 7])
    assert filtered - deduplicated == Counter([8, 200, 201])
    assert mixed.keys() <= deduplicated.keys() and {
        mixed[n] for n in range(100, 140)
    } >= {1, 2}

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert Counter(row.doc_id for row in packed.filter("piece = 0").collect()) == mixed


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
