"""Format the selected branches of reply trees as training text with a loss mask.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/ROLE]

A control string inside a text or role is escaped by inserting a backslash after its first character, even if it already
has backslashes there. This prevents turn injection, leaves other text unchanged, and is undone by removing a backslash.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.columns import first_match
from tillwright.llm.reply_trees import select_best_branches

BOS_TOKEN = "<s>"
# The opening and closing markers around the text of a turn.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Any other role is written by name. These markers go before the role, before the text and after the text.
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)
LOSS_ROLE = "assistant"
TURNS_PER_PART = 1024

_CONTROL_RE = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = "|".join(
    rf"{re.escape(marker[0])}(?=\\*{re.escape(marker[1:])})"
    for marker in CONTROL_STRINGS
)
_ESCAPED_RE = re.compile(rf"({_ESCAPE_PATTERN})\\")


def format_conversations(
    messages: DataFrame,
    branches_per_tree: int | None = 1,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format each branch returned by ``reply_trees.select_best_branches``. See that function for edge cases.

    Returns ``tree_id``, ``leaf_id``, ``part``, ``n_parts``, ``score``, ``n_turns``, ``text`` and ``loss_spans``. The
    spans are the end-exclusive code point offsets of the assistant's texts in ``text``, one per assistant turn even if
    it is empty. Each conversation is one row, unless it exceeds ``turns_per_part`` turns and continues in parts 1, 2
    and so on, whose texts concatenate to the full conversation. Text is never truncated.
    """
    part_size = int(turns_per_part)
    turns = select_best_branches(messages, branches_per_tree).withColumns(
        {
            "part": F.expr(f"turn div {part_size}"),
            "n_parts": F.expr(f"(length - 1) div {part_size} + 1"),
        }
    )
    other_role_opening = F.concat(
        F.lit(OTHER_ROLE_MARKERS[0]),
        escape_control_strings(F.col("role")),
        F.lit(OTHER_ROLE_MARKERS[1]),
    )
    opening, closing = (
        first_match(
            [
                (F.col("role") == role, markers[i])
                for role, markers in ROLE_MARKERS.items()
            ],
            default,
        )
        for i, default in enumerate((other_role_opening, OTHER_ROLE_MARKERS[2]))
    )
    opening = F.concat(F.when(F.col("turn") == 0, BOS_TOKEN).otherwise(""), opening)
    turns = turns.withColumns(
        {
            "opening": opening,
            "text": escape_control_strings(F.col("text")),
            "closing": closing,
        }
    )

    part_keys = ["tree_id", "leaf_id", "part", "n_parts"]
    formatted_turn = F.concat("opening", "text", "closing")
    text_end = F.sum(F.length(formatted_turn)).over(
        Window.partitionBy(*part_keys).orderBy("turn")
    ) - F.length("closing")
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", formatted_turn.alias("piece")))
    )
    return (
        turns.withColumn("end", text_end)
        .groupBy(*part_keys)
        .agg(
            F.min("score").alias("score"),
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns["piece"], "").alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == LOSS_ROLE, span))
            ).alias("loss_spans"),
        )
    )


def escape_control_strings(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?=[<\[])(?:{_ESCAPE_PATTERN})", r"$0\\")


def unescape_control_strings(text: str) -> str:
    return _ESCAPED_RE.sub(r"\1", text) if "\\" in text else text


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted conversation or conversation part."""
    role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
    segments = _CONTROL_RE.split(formatted_text)
    for before, marker, after in zip(segments[::2], segments[1::2], segments[2::2]):
        if marker in role_by_marker:
            yield role_by_marker[marker], unescape_control_strings(after)
        elif marker == OTHER_ROLE_MARKERS[1]:
            yield unescape_control_strings(before), unescape_control_strings(after)
