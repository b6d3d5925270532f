"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

Each text is evaluated independently, in near-linear time in its length. No shuffle is required.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfclock.llm.text import WORD_PATTERN, let, text_or_empty, split_words

SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦▪]"
ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"
REPEAT_NGRAM_SIZE = 3

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the be to of and a in that have it is was are for on with as at by this
    der die das und zu den von mit ist nicht ein eine sich des auf für im dem
    le la les de du et un une que qui dans pour pas sur au avec par est
    el los las y en del se por con no una para es al lo su
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds that ``measure``, a count or ratio column, must satisfy to pass."""

    measure: str
    at_least: float = -inf
    at_most: float = inf


DEFAULT_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("mean_word_length", at_least=3, at_most=12),
    QualityRule("symbol_ratio", at_most=0.1),
    QualityRule("stop_word_ratio", at_least=0.02),
    QualityRule("repeat_word_ratio", at_most=0.5),
    QualityRule("dup_line_ratio", at_most=0.5),
    QualityRule("dup_line_char_ratio", at_most=0.3),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.3),
)

# Maps each ratio to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the ``doc_id``, counts, ``RATIOS``, ``failed_rules`` and ``kept`` for each row.

    Lines are split on line feeds and counted only if they contain a word. Null text is treated as
    empty, and a ratio with a zero denominator is 0. Texts are never truncated. Rows are evaluated
    independently, so null and duplicate ids pass through and empty input produces empty output.
    Other columns are ignored.
    """
    results = docs.select("doc_id", inline(array(_evaluate_rules(rules, stop_words))))
    return results.select("doc_id", "counts.*", "ratios.*", "failed_rules", "kept")


def filter_passing_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all their columns."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(rules: Sequence[QualityRule], stop_words: Sequence[str]) -> Column:
    def apply_rules(counts: Column) -> Column:
        ratios = {
            name: zeroifnull(try_divide(counts[numerator], counts[denominator])).alias(
                name
            )
            for name, (numerator, denominator) in RATIOS.items()
        }

        def name_if_failed(rule: QualityRule) -> Column:
            value = (
                ratios[rule.measure] if rule.measure in ratios else counts[rule.measure]
            )
            return when(~value.between(rule.at_least, rule.at_most), rule.measure)

        failed_rules = array_compact(
            array(*map(name_if_failed, rules)).cast("array<string>")
        )
        return struct(
            counts.alias("counts"),
            struct(*ratios.values()).alias("ratios"),
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return let(_compute_text_counts(text_or_empty(), stop_words), apply_rules)


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_chars(texts: Column) -> Column:
        return length(array_join(texts, ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": count_chars(words),
            "n_symbols": size(regexp_extract_all(text, lit(SYMBOL), 0)),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "line_chars": count_chars(lines),
            "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    N-grams are first sorted as 64-bit keys, with a hash in the upper 32 bits and the start index
    in the lower 32. Only those that share a hash are then sorted and compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    def encode_key(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    keys = transform(sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE), encode_key)
    candidates = _filter_shared_prefixes(keys, lambda key: shiftright(key, 32))
    repeated = _filter_shared_prefixes(
        transform(candidates, decode_key), lambda ngram: ngram["text"]
    )
    covered_positions = transform(
        repeated["start"],
        lambda start: sequence(start, start + (REPEAT_NGRAM_SIZE - 1)),
    )
    num_covered = size(array_distinct(flatten(covered_positions)))
    return when(size(words) > REPEAT_NGRAM_SIZE, num_covered).otherwise(0)


def _filter_shared_prefixes(
    items: Column, prefix: Callable[[Column], Column]
) -> Column:
    """Keep the items that share a ``prefix`` with another. It must be their leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def matches_adjacent(item: Column, index: Column) -> Column:
            return prefix(item).isin(
                *(prefix(get(sorted_items, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_items, matches_adjacent)

    return let(sort_array(items), keep_duplicates)
