"""Select conversations from reply trees.

A messages table has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Every root-to-leaf
path is a candidate conversation. Paths are traversed by pointer jumping: each self-join doubles the distance covered,
so a depth of n takes log n joins. These joins exclude the text column, and no tree is ever collected into one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.documents import text_or_empty
from tillwright.operators.lookups import join_null_safe, repeated_keys
from tillwright.operators.ranking import with_position
from tillwright.operators.staging import Store, materialize, working_tables

_MESSAGE_KEYS = ["tree_id", "message_id"]
_PATH_COLUMNS = ["tree_id", "leaf_id", "score", "length"]


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into messages that each reply to the previous row.

    Rows are ordered by turn (nulls last), then by role and text. Every row becomes a message, including duplicates.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    turns = conversations.select(
        F.col("conv_id").alias("tree_id"), "turn", role, text_or_empty().alias("text")
    )
    numbered = with_position(
        turns,
        ["tree_id", F.asc_nulls_last("turn")],
        "message_id",
        ties=["role", "text"],
    )
    # The parent_id of a conversation's first message points outside its tree, which makes that message a root.
    return numbered.drop("turn").withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)}
    )


def select_best_branches(
    messages: DataFrame, paths_per_tree: int | None = 1
) -> DataFrame:
    """Return the turns of each tree's top ``paths_per_tree`` root-to-leaf paths, or of all paths if it is None.

    Paths are ranked by highest mean message score, then greatest length, then smallest ``leaf_id``. Returns
    ``tree_id``, ``leaf_id``, the path's ``score`` and ``length``, ``turn`` (0 at the root), ``role`` and ``text``.

    A message whose parent is null or missing from its tree is a root. Messages in or descended from a cycle have no
    root and are excluded, as are messages with a null id. Duplicate ids are resolved by keeping the first message in
    order of parent, role, text and score. A null or NaN score is treated as 0, a null role or text as empty, and a null
    ``tree_id`` as a separate tree. Other columns are ignored, and empty input returns no rows.
    """
    messages = _deduplicate_messages(messages)
    with working_tables(messages.sparkSession) as store:
        *jump_tables, path_totals = _build_jump_tables(
            store(messages.drop("role", "text")), store
        )
        parents = (
            jump_tables[0]
            .select("tree_id", F.col("ancestor").alias("message_id"))
            .dropna(subset="message_id")
        )
        paths = join_null_safe(
            path_totals.filter(F.col("ancestor").isNull()),
            parents.distinct(),
            _MESSAGE_KEYS,
            "left_anti",
        )
        paths = paths.select(
            *_MESSAGE_KEYS, (F.col("total") / F.col("length")).alias("score"), "length"
        )
        if paths_per_tree is not None:
            rank_window = Window.partitionBy("tree_id").orderBy(
                F.desc("score"), F.desc("length"), "message_id"
            )
            paths = paths.withColumn("rank", F.row_number().over(rank_window)).filter(
                F.col("rank") <= paths_per_tree
            )
        leaves = paths.withColumns(
            {"leaf_id": F.col("message_id"), "turn": F.col("length") - 1}
        )
        turns = materialize(_with_ancestors(leaves, jump_tables))
    turns = join_null_safe(
        turns, messages.select(*_MESSAGE_KEYS, "role", "text"), _MESSAGE_KEYS
    )
    return turns.select(*_PATH_COLUMNS, "turn", "role", "text")


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per message key. Duplicates are detected on the keys alone, so only their texts are shuffled."""
    content = F.struct(
        "parent_id",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        F.nanvl(
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
    )
    valid = messages.filter(F.col("message_id").isNotNull()).select(
        *_MESSAGE_KEYS, content.alias("content")
    )
    duplicate_keys = materialize(
        repeated_keys(valid, _MESSAGE_KEYS).select(*_MESSAGE_KEYS)
    )
    deduplicated = (
        join_null_safe(valid, duplicate_keys, _MESSAGE_KEYS, "left_semi")
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.min("content").alias("content"))
    )
    unique = join_null_safe(
        valid.select(*_MESSAGE_KEYS, "content.*"),
        duplicate_keys,
        _MESSAGE_KEYS,
        "left_anti",
    )
    return unique.union(materialize(deduplicated.select(*_MESSAGE_KEYS, "content.*")))


def _build_jump_tables(messages: DataFrame, store: Store) -> list[DataFrame]:
    """Build jump tables, where table k holds each message's ``ancestor`` 2**k levels up, or null if past the root.

    ``length`` and ``total`` are the message count and score sum from the message up to, but excluding, that ancestor.
    """
    parents = messages.select(
        "tree_id",
        F.col("message_id").alias("parent_id"),
        F.col("message_id").alias("ancestor"),
    )
    with_parents = join_null_safe(messages, parents, ["tree_id", "parent_id"], "left")
    jump_table = store(
        with_parents.select(
            *_MESSAGE_KEYS,
            "ancestor",
            F.expr("1L AS length"),
            F.col("score").alias("total")
        )
    )
    jump_tables = [jump_table]
    n_unresolved = _count_with_ancestor(jump_table)
    while True:
        ancestor_jumps = jump_table.toDF(
            "tree_id", "ancestor", "further", "length_above", "total_above"
        )
        doubled = join_null_safe(
            jump_table.filter(F.col("ancestor").isNotNull()),
            ancestor_jumps,
            ["tree_id", "ancestor"],
        ).select(
            *_MESSAGE_KEYS,
            "further",
            F.col("length") + F.col("length_above"),
            F.col("total") + F.col("total_above")
        )
        jump_table = store(jump_table.filter(F.col("ancestor").isNull()).union(doubled))
        jump_tables = [*jump_tables, jump_table]
        prev_unresolved = n_unresolved
        n_unresolved = _count_with_ancestor(jump_table)
        # If an iteration makes no progress, the remaining messages are in or below a cycle and have no root.
        if n_unresolved in (0, prev_unresolved):
            return jump_tables


def _count_with_ancestor(jump_table: DataFrame) -> int:
    return jump_table.filter(F.col("ancestor").isNotNull()).count()


def _with_ancestors(turns: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path. Every join halves the gap between the messages found so far."""
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        joined = join_null_safe(
            turns, jump_table.select(*_MESSAGE_KEYS, "ancestor"), _MESSAGE_KEYS
        )
        ancestor = F.struct(
            F.col("ancestor").alias("message_id"),
            (F.col("turn") - (1 << level)).alias("turn"),
        )
        self_and_ancestor = F.inline(F.array(F.struct("message_id", "turn"), ancestor))
        turns = joined.select(*_PATH_COLUMNS, self_and_ancestor).filter(
            F.col("turn") >= 0
        )
    return turns
