"""Licence scans by canonical digest, in built-in functions alone.

Texts that differ only in case, punctuation, spacing, list numbers, copyright lines or equivalent
spellings have one canonical form. Its digest is hash-joined to those of the known licences. A match
is always of an entire licence or notice, so a text that merely mentions one is left alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from shelfclock.llm.text import text_or_empty
from shelfclock.operators.joins import broadcast_if_small
from shelfclock.sources.parquet import materialize

# Spellings that mean the same in a licence, as stems without spaces, and the one that is kept.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# A copyright line claims with a sign, a year or a blank for one; "copyright notice" does not.
_COPYRIGHT_MARKER = r"(?:copyright[ \t:]*+(?:\(c\)|[©0-9<\[{])|©|\(c\)[ \t]*+[0-9]{4})"
_COPYRIGHT_LINE = _COPYRIGHT_MARKER + r"[^\n]*?(?=all rights reserved|\n|\z)"
_LIST_NUMBER = r"\(?(?:[0-9]{1,2}|[a-z])[.)][ \t]++(?=\S)"
_LINE_PREFIX = rf"\n[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
_IGNORED_CHARS = r"[^a-z\n&\p{L}\p{N}]++"


def canonicalize_lines(text: Column) -> Column:
    """A text reduced to its significant letters and digits, with its line feeds still in place."""
    text = regexp_replace(concat(lit("\n"), lower(text)), _LINE_PREFIX, "\n")
    text = regexp_replace(text, _IGNORED_CHARS, "")
    for spelling, kept in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(spelling), lit(kept))
    return text


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look each document up among the ``known`` rows of ``license`` and ``text``.

    A row has the ``doc_id``, the canonical ``digest`` of the entire text, the ``license`` that the
    entire text is (else null), and the sorted ``licenses`` that it or one of its paragraphs or
    lines is. Where several licences have one text, ``license`` is the first by name.

    Texts of any length are scanned whole; null and empty ones match nothing. Rows with one id,
    even null, and one canonical text give one row. Other columns are ignored, and no rows give no
    rows. Texts are never shuffled.
    """
    digests = known.select(
        "license", _canonical_digest(canonicalize_lines(text_or_empty())).alias("part")
    )
    digests = materialize(
        digests.filter(col("part") != _canonical_digest(lit(""))).dropna().distinct()
    )

    lines = col("lines")
    is_entire = col("place") == 0
    paragraphs = array_remove(split(lines, "\n\n+"), lines)
    parts = transform(concat(paragraphs, split(lines, "\n")), _canonical_digest)
    return (
        docs.select(
            "doc_id", explode(array(canonicalize_lines(text_or_empty()))).alias("lines")
        )
        .withColumn("digest", _canonical_digest(lines))
        .select("doc_id", "digest", posexplode(array_prepend(parts, col("digest"))))
        .toDF("doc_id", "digest", "place", "part")
        .join(broadcast_if_small(digests), "part", "left")
        .filter(is_entire | isnotnull("license"))
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(is_entire, col("license"))).alias("license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )


def _canonical_digest(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n")), 256)
