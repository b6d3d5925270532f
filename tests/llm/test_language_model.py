import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfclock.llm import attention, jobs
from shelfclock.llm.attention import Architecture, Network, Windows, split_into_windows
from shelfclock.llm.language_model import LanguageModel, SubwordCorpus
from shelfclock.llm.subwords import Subwords
from shelfclock.llm.word_baseline import compute_baseline_scores
from shelfclock.sources.parquet import materialize
from tests.llm.corpus import (
    assert_matches_reference_sql,
    make_documents_df,
    lowercase_words,
    edge_case_documents,
)
from tests.support.compare import assert_rows

# Three documents, each terminated by token 0.
TOKENS = np.array([3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 0, 0, 2, 7, 0])
BOUNDS = np.array([0, 15, 16, 19])


@pytest.fixture
def network() -> Network:
    untrained = Network.untrained(
        np.arange(10.0, 0, -1) ** 4, Architecture(4, 5, 5), seed=0
    )
    weights = np.random.default_rng(0).normal(0, 0.7, untrained.weights.shape)
    return Network(weights, untrained.squares, untrained.class_bounds)


def reference_log_probability(
    network: Network, context: list[int], target: int
) -> float:
    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits) / np.exp(logits).sum()

    weights = network.weights
    embeddings = weights[context] + weights[network.positions][: len(context)]
    attention_weights = softmax(
        embeddings @ (embeddings[-1] @ weights[network.to_query])
    )
    hidden = np.append(
        np.tanh(
            embeddings[-1] + attention_weights @ embeddings @ weights[network.to_value]
        )[:-1],
        1,
    )
    target_class = network.class_of[target]
    class_start, class_end = network.class_bounds[target_class : target_class + 2]
    in_class_prob = softmax(weights[network.outputs][class_start:class_end] @ hidden)[
        target - class_start
    ]
    return math.log(
        softmax(weights[network.classes] @ hidden)[target_class] * in_class_prob
    )


@pytest.mark.parametrize("overlap", [0, 2, 4])
def test_batched_windows_score_each_token_once_with_causal_context(network, overlap):
    expected, stride = [], 5 - overlap
    for document in np.split(TOKENS, BOUNDS[1:-1]):
        for position, target in enumerate(document):
            start = max(0, (position - overlap) // stride * stride)
            context = [0, *document][start : position + 1]
            expected.append(reference_log_probability(network, context, target))
    actual = network.log_probabilities(split_into_windows(TOKENS, BOUNDS, 5, overlap))
    assert actual == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one(network):
    inputs = np.tile(TOKENS[:5], (10, 1))
    targets = np.tile(np.arange(10), (5, 1)).T
    log_probs = network.log_probabilities(
        Windows(inputs, targets, np.ones((10, 5), bool))
    )
    assert np.exp(log_probs).reshape(10, 5).sum(axis=0) == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    windows = split_into_windows(TOKENS, BOUNDS, 5, 1)
    actual = np.zeros_like(network.weights)
    for rows, gradient in network.gradients(windows):
        actual[rows] += gradient
    base_log_prob = network.log_probabilities(windows).sum()
    for index in np.ndindex(actual.shape):
        network.weights[index] += 1e-7
        numerical_gradient = (
            base_log_prob - network.log_probabilities(windows).sum()
        ) / 1e-7
        network.weights[index] -= 1e-7
        assert actual[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_results_are_independent_of_chunk_size(network, monkeypatch):
    windows = split_into_windows(np.tile(TOKENS, 4), np.arange(5) * len(TOKENS), 5, 1)
    log_probs = network.log_probabilities(windows)
    gradients = network.gradients(windows)
    monkeypatch.setattr(attention, "_WINDOWS_PER_BLOCK", 3)
    monkeypatch.setattr(attention, "_ODDS_AT_ONCE", 1)
    assert network.log_probabilities(windows) == pytest.approx(log_probs)
    for (_, chunked), (_, unchunked) in zip(
        network.gradients(windows), gradients, strict=True
    ):
        assert chunked == pytest.approx(unchunked)


@pytest.mark.filterwarnings("error")
def test_large_weights_do_not_overflow_float32(network):
    scaled_network = Network(
        np.float32(100 * network.weights), network.squares, network.class_bounds
    )
    windows = split_into_windows(TOKENS, BOUNDS, 5, 1)
    scaled_network.learn(windows, rate=0.3)
    assert (
        np.isfinite(scaled_network.weights).all()
        and np.isfinite(scaled_network.log_probabilities(windows)).all()
    )


def test_training_step_reuses_buffers_without_stale_values():
    network = Network.untrained(np.arange(200.0, 0, -1), Architecture(), seed=0)
    tokens = np.random.default_rng(0).integers(0, 200, 1 << 15)
    windows = split_into_windows(
        tokens, np.array([0, 20_001, len(tokens)]), network.context, 0
    )
    network.learn(windows.take(slice(0, 520)), rate=0.3)
    next_batch = windows.take(slice(520, None))
    tracemalloc.start()
    gradients = network.gradients(next_batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 128 * next_batch.inputs.size
    expected_gradients = Network(
        network.weights, network.squares, network.class_bounds
    ).gradients(next_batch)
    for (_, actual), (_, expected) in zip(gradients, expected_gradients, strict=True):
        assert actual == pytest.approx(expected)


def test_word_is_encoded_once_across_contexts_and_ids_match_exact_tokenizer(
    spark, monkeypatch
):
    subwords = Subwords.load(spark)
    encode_fast = Subwords._encode_fast
    encoded_words = []

    def spy_encode_fast(self, words):
        encoded_words.extend(words.to_pylist())
        return encode_fast(self, words)

    monkeypatch.setattr(Subwords, "_encode_fast", spy_encode_fast)
    # Intentionally garbled synthetic text, to cover every pair of adjacent character classes.
    rng = random.Random(0)
    fragments = [*"aZsré7.'@[`{ \n\t\x1c\xa0中", "'re", "'ll", "\n\n"]
    texts = [" cat, cat. cat's cat\ncow cat7"]
    texts += ["".join(rng.choices(fragments, k=n % 20)) for n in range(5000)]
    ids, bounds = subwords.encode(pa.array(texts), 2, "<u4")
    assert [word for word in encoded_words if "cat" in word] == [" cat"]
    for text, actual in zip(texts, np.split(ids, bounds[1:-1]), strict=True):
        assert [*actual] == [
            *subwords.exact.value.encode(text, add_special_tokens=False).ids,
            2,
        ]


def test_model_learns_copy_task_that_requires_attention(spark):
    rng = random.Random(0)
    nouns = [" cat", " dog", " sun", " sea"]

    def generate_phrases(repeat_noun: bool) -> str:
        subjects = rng.choices(nouns, k=60)
        return "".join(
            f"{subject} is{subject if repeat_noun else rng.choice(nouns)}."
            for subject in subjects
        )

    rows = [(n, generate_phrases(repeat_noun=n < 305)) for n in range(310)]
    corpus = SubwordCorpus.tokenize(
        make_documents_df(spark, rows), col("doc_id") >= 300, rounds=2
    )
    model = LanguageModel.train(corpus, Architecture(16, 8, 2), windows_per_step=4)
    scores = model.score(corpus).filter("doc_id >= 300").orderBy("doc_id").collect()
    phrase_scores = [row.score / 60 / math.log10(len(nouns)) for row in scores]
    # One random noun per phrase scores -1; a model that misses the repetition scores -2 at best.
    assert min(phrase_scores[:5]) > -1.5 and max(phrase_scores[5:]) < -2


def test_edge_cases_are_scored_and_untrained_model_is_uniform(spark):
    rows = edge_case_documents()
    corpus = SubwordCorpus.tokenize(make_documents_df(spark, rows), lit(True), rounds=1)
    model = LanguageModel.train(corpus)
    scores = model.score(corpus).collect()
    assert Counter(row.doc_id for row in scores) == Counter(row[0] for row in rows)
    assert {row.n_subwords for row in scores if row.doc_id in (1, 2)} == {1}
    for row in scores:
        assert row.score == pytest.approx(
            -row.n_subwords * math.log10(corpus.end_id + 1)
        )
    assert model.score(
        SubwordCorpus.tokenize(make_documents_df(spark, []), lit(False))
    ).isEmpty()


@pytest.mark.parametrize("common_words", [0, 20])
def test_baseline_matches_reference_counts_on_edge_cases(spark, common_words):
    rows = edge_case_documents(3000)
    train_counts = Counter(
        w for row in rows if row[0] != 5 for w in [*lowercase_words(row[1]), None]
    )
    expected = []
    for doc_id, text in {row[:2] for row in rows}:
        counts = [train_counts[word] for word in [*lowercase_words(text), None]]
        score = sum(
            math.log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
            for count in counts
        )
        num_in_vocab = sum(map(bool, counts))
        expected.append(
            (
                doc_id,
                doc_id == 5,
                len(counts),
                num_in_vocab,
                train_counts.total(),
                score,
            )
        )
    result = compute_baseline_scores(
        make_documents_df(spark, rows), col("doc_id") == 5, common_words
    )
    assert_rows(result.drop("content_key"), expected)


def test_baseline_returns_no_rows_for_empty_input(spark):
    assert compute_baseline_scores(make_documents_df(spark, []), lit(False)).isEmpty()


def test_job_matches_reference_sql_and_has_low_held_out_perplexity(spark, corpus_dir):
    scores = materialize(jobs.language_model_scores(spark, corpus_dir))
    assert_matches_reference_sql(scores, "word_baseline", corpus_dir)
    mean_log_prob = (
        scores.filter("held_out").agg(F.sum("score") / F.sum("n_subwords")).first()[0]
    )
    assert 10**-mean_log_prob < 200
