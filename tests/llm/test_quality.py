import random
from collections import Counter

from shelfclock.llm import jobs
from shelfclock.llm.quality import (
    QualityRule,
    evaluate_quality,
    filter_passing_documents,
)
from tests.llm.corpus import (
    assert_matches_reference_sql,
    make_documents_df,
    edge_case_documents,
    generate_text,
    words,
)
from tests.support.compare import assert_rows
from tests.support.plans import get_query_plan


def reference_counts(text: str | None) -> tuple[int, ...]:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    rows = edge_case_documents() + [
        (n, "".join(rng.choices("aA#  \n", k=n))) for n in range(60)
    ]
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result = evaluate_quality(make_documents_df(spark, rows)).select("doc_id", *columns)
    assert_rows(result, [(row[0], *reference_counts(row[1])) for row in rows])


def test_each_rule_rejects_violating_text_and_clean_text_passes(spark):
    clean_text = generate_text(0, 200)
    failing_text_by_rule = {
        "n_words": generate_text(0, 49),
        "mean_word_length": clean_text.replace(" ", "_"),
        "symbol_ratio": clean_text.replace(" ", "$ "),
        "stop_word_ratio": " ".join(word + "x" for word in words(clean_text)),
        "repeat_word_ratio": clean_text + clean_text,
        "dup_line_ratio": clean_text + "\nx" * 30,
        "dup_line_char_ratio": clean_text + ("\n" + "y" * 1200) * 3,
        "bullet_line_ratio": "- " + clean_text.replace("\n", "\n- "),
        "ellipsis_line_ratio": clean_text.replace("\n", "...\n"),
    }
    docs = make_documents_df(
        spark,
        enumerate([*failing_text_by_rule.values(), clean_text, generate_text(0, 50)]),
    )
    results = evaluate_quality(docs).orderBy("doc_id").collect()
    assert all(
        rule_name in row.failed_rules
        for rule_name, row in zip(failing_text_by_rule, results)
    )
    assert [row.kept for row in results] == [False] * len(failing_text_by_rule) + [
        True,
        True,
    ]
    assert (
        sorted(filter_passing_documents(docs).collect()) == sorted(docs.collect())[-2:]
    )
    assert (
        filter_passing_documents(docs, [QualityRule("n_words", at_least=400)]).count()
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_job_runs_in_single_pass_and_matches_reference_sql(spark, corpus_dir):
    result = jobs.quality_verdicts(spark, corpus_dir)
    assert not any(
        operator in get_query_plan(result)
        for operator in ("Exchange", "Python", "Arrow")
    )
    assert_matches_reference_sql(result, "text_measures", corpus_dir)
    assert result.filter("base_failed AND kept").isEmpty()
