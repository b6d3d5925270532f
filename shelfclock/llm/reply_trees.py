"""Select conversation paths from reply trees.

A message has a ``conv_id``, a ``message_id`` within that conversation, the ``parent_id`` it replies
to, a ``role``, a ``text`` and a ``score``. Trees are traversed by pointer jumping with self-joins,
so a depth of n takes log2(n) rounds. A path is represented by its leaf and expanded only once it is
selected, so the work stays proportional to the message count however much the paths overlap.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
    zeroifnull,
)

from shelfclock.llm.text import text_or_empty
from shelfclock.operators.joins import union_all
from shelfclock.operators.running import rank_within
from shelfclock.sources.parquet import materialize

_MESSAGE_KEYS = ["conv_id", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a linear chain of replies.

    Every row becomes a message, including duplicates. Ties on turn are broken by role, then text,
    and nulls sort last.
    """
    sort_keys = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    projected = turns.select("conv_id", "turn", "role", "text")
    return rank_within(projected, "message_id", ["conv_id"], sort_keys).select(
        *_MESSAGE_KEYS,
        nullif(col("message_id") - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the turns of each conversation's top root-to-leaf paths, ranked by mean message score.

    Each row has ``conv_id``, the 1-based ``branch``, its ``path_score``, the 0-based ``turn``, and
    the ``message_id``, ``role`` and ``text``. Ties are broken by longer path, then smaller leaf id.

    A message whose parent is null or missing is a root. Messages that cannot reach a root because
    of a cycle are excluded, as are those with a null ``conv_id`` or ``message_id``. Rows are
    deduplicated by id, keeping the highest score. Null roles and texts are treated as empty, and
    null or NaN scores as 0. Other columns are ignored, and empty input produces empty output.
    """
    score = nanvl(zeroifnull(col("score").cast("double")), lit(0.0)).alias("score")
    record = struct(score, "parent_id", text_or_empty("role"), text_or_empty())
    deduped = (
        messages.dropna(subset=_MESSAGE_KEYS)
        .groupBy(_MESSAGE_KEYS)
        .agg(F.max(record).alias("best"))
    )
    messages = materialize(deduped.select(*_MESSAGE_KEYS, "best.*"))
    root_paths, jump_tables = _accumulate_root_paths(messages)

    parents = messages.select(
        "conv_id", col("parent_id").alias("message_id")
    ).distinct()
    leaves = root_paths.join(parents, _MESSAGE_KEYS, "left_anti")
    path_score = col("score") / col("turns")
    rank_window = Window.partitionBy("conv_id").orderBy(
        path_score.desc(), desc("turns"), "message_id"
    )
    # Each task keeps only its local top branches, so even very wide trees stay distributed.
    path_nodes = leaves.select(
        *_MESSAGE_KEYS,
        row_number().over(rank_window).alias("branch"),
        path_score.alias("path_score"),
        (col("turns") - 1).alias("turn"),
    ).filter(col("branch") <= branches)

    for level, jump_table in reversed(list(enumerate(jump_tables))):
        node = struct("message_id", "turn")
        ancestor = struct(
            col("above").alias("message_id"), (node.turn - 2**level).alias("turn")
        )
        path_nodes = (
            path_nodes.join(
                jump_table.select(*_MESSAGE_KEYS, "above"), _MESSAGE_KEYS, "left"
            )
            .select("conv_id", "branch", "path_score", inline(array(node, ancestor)))
            .filter(isnotnull("message_id"))
        )
    return path_nodes.join(messages, _MESSAGE_KEYS).select(
        "conv_id", "branch", "path_score", "turn", "message_id", "role", "text"
    )


def _accumulate_root_paths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``turns`` and total ``score`` from the root to each message, and the jump tables.

    In jump table n, ``above`` is the ancestor 2**n levels up, for each message that has one.
    """
    parents = messages.select("conv_id", col("message_id").alias("parent_id"))
    frontier = materialize(
        messages.join(
            parents.withColumn("above", col("parent_id")), parents.columns, "left"
        ).select(*_MESSAGE_KEYS, "above", lit(1).cast("long").alias("turns"), "score")
    )
    resolved, jump_tables = [], []
    while True:
        resolved.append(frontier.filter(isnull("above")))
        num_resolved, num_pending = frontier.agg(
            count_if(isnull("above")), count("above")
        ).first()
        # Depths are contiguous, so if no message reaches a root in a round, only cycles remain.
        if not num_resolved or not num_pending:
            return union_all(resolved), jump_tables
        jump_tables.append(frontier.filter(isnotnull("above")))
        ancestors = union_all([*resolved, jump_tables[-1]]).select(
            "conv_id",
            col("message_id").alias("above"),
            struct("above", "turns", "score").alias("ahead"),
        )
        frontier = materialize(
            jump_tables[-1]
            .join(ancestors, ["conv_id", "above"])
            .select(
                *_MESSAGE_KEYS,
                "ahead.above",
                (col("turns") + col("ahead.turns")).alias("turns"),
                (col("score") + col("ahead.score")).alias("score"),
            )
        )
