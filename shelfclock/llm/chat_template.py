r"""Format conversations as training text with a loss mask, and parse them back.

Each turn is ``### role: text</turn>`` followed by a newline. Roles and texts are escaped by doubling
backslashes and inserting one into every delimiter, so message content cannot open or close a turn.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from shelfclock.llm.reply_trees import select_best_paths
from shelfclock.llm.text import let
from shelfclock.operators.running import cumulative_window

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>\n"

_TEXT_ESCAPE_PATTERN = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
_ROLE_ESCAPE_PATTERN = _TEXT_ESCAPE_PATTERN + r"|(?<=:) "


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render one row per path from ``select_best_paths``, whose handling of malformed rows applies.

    The output has ``conv_id``, ``branch``, ``path_score``, the full ``text`` and a ``loss_mask``
    with the zero-based ``start`` and ``length``, in UTF-8 bytes, of each ``trained_roles`` message.
    Reply trees can be any size, but each selected path becomes one value and must fit in memory.
    """
    path_keys = ["conv_id", "branch", "path_score"]
    header = concat(lit(OPEN), _escape("role", _ROLE_ESCAPE_PATTERN), lit(AFTER_ROLE))
    body_length = octet_length("body")
    end_offset = F.sum(octet_length("head") + body_length + len(CLOSE)).over(
        cumulative_window(path_keys, "turn")
    )
    span = struct(
        (col("end") - len(CLOSE) - body_length).alias("start"),
        body_length.alias("length"),
    )
    rendered_turn = struct("turn", concat("head", "body", lit(CLOSE)).alias("text"))
    is_trained = col("role").isin(*trained_roles)
    return (
        select_best_paths(messages, branches)
        .withColumns({"head": header, "body": _escape("text", _TEXT_ESCAPE_PATTERN)})
        .withColumn("end", end_offset)
        .groupBy(path_keys)
        .agg(
            array_join(sort_array(collect_list(rendered_turn))["text"], "").alias(
                "text"
            ),
            sort_array(collect_list(when(is_trained, span))).alias("loss_mask"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of unescaped ``role`` and ``text`` structs."""

    def to_turn_struct(parts: Column) -> Column:
        role = substr(parts[0], lit(len(OPEN) + 1))
        return struct(_unescape(role).alias("role"), _unescape(parts[1]).alias("text"))

    turns = array_remove(split(text, CLOSE), "")
    return transform(
        transform(turns, lambda turn: split(turn, AFTER_ROLE, 2)), to_turn_struct
    )


def extract_masked_texts(text: Column, loss_mask: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        spans = transform(
            loss_mask, lambda span: substr(text_bytes, span.start + 1, span.length)
        )
        return transform(spans, lambda span_bytes: _unescape(span_bytes.cast("string")))

    return let(text.cast("binary"), extract_spans)


def audit_formatted_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums of the formatted text and its loss mask, to audit an export.

    ``turns_sha256`` hashes every role and text, each followed by a newline. ``loss_sha256`` hashes
    the texts covered by the loss mask, concatenated without a separator.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return formatted.withColumns(
        {
            "turns": parse_turns(col("text")),
            "trained": array_join(
                extract_masked_texts(col("text"), col("loss_mask")), ""
            ),
        }
    ).select(
        "conv_id",
        "branch",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
    )


def _escape(col_name: str, pattern: str) -> Column:
    return regexp_replace(col_name, pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")
