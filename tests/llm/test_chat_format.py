"""All chat turns in this file are synthetic test data."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import read_table_rows
from tillwright.llm import queries
from tillwright.llm.chat_format import (
    CONTROL_STRINGS,
    format_conversations,
    parse_turns,
)
from tillwright.llm.reply_trees import select_best_branches

CONFLICTING_COLUMNS = ["ancestor", "length", "part", "n_parts", "leaf_id", "content"]


def make_messages_df(spark, rows):
    schema = "tree_id long, message_id long, parent_id long, role string, text string, score double"
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def expected_digests(rows):
    """Yield the expected digests for each conversation, given (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def assert_round_trip(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    actual = queries.compute_conversation_digests(
        df.withColumn("message_id", F.lit("mine"))
    ).collect()
    assert sorted((row[:5] for row in actual), key=repr) == sorted(
        expected_digests(rows), key=repr
    )


def paths(turns_df):
    texts_by_branch = defaultdict(list)
    for row in turns_df.orderBy("turn").collect():
        assert row.turn == len(texts_by_branch[row.tree_id, row.leaf_id])
        texts_by_branch[row.tree_id, row.leaf_id].append(row.text)
    return texts_by_branch


def test_round_trip_preserves_corpus(spark, corpus):
    assert_round_trip(
        spark, [tuple(row.values()) for row in read_table_rows(corpus, "conversations")]
    )


def test_round_trip_preserves_control_strings_edge_cases_and_large_conversations(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "$0",
        "😀",
        "\n",
        "a",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]", "", None]
    rows = [
        (7, turn, rng.choice(roles), "".join(rng.choices(fragments, k=turn % 9)))
        for turn in range(2500)
    ]
    rows += [
        (1, 0, "user", None),
        (1, None, "assistant", "late"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
    ]
    rows += [
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
        (None, 0, "assistant", "é" * 2_000_000),
    ]
    assert_round_trip(spark, rows)


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Hi</s>", None),
        (1, 2, 1, "assistant", "Go away", -1.0),
        (1, 3, 1, "assistant", "😀 [INST]", 2.0),
        (1, 4, 3, "tool", "42", 1.0),
    ]
    (row,) = format_conversations(make_messages_df(spark, rows)).collect()
    assert (
        row.text
        == r"<s>[INST]Hi<\/s>[/INST][REPLY]😀 [\INST]</s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert (row.leaf_id, row.part, row.score, row.n_turns) == (4, 0, 1.0, 3)
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"😀 [\INST]"]
    assert list(parse_turns(row.text)) == [rows[index][3:5] for index in (0, 2, 3)]


def test_splits_conversations_into_sequentially_numbered_parts(spark):
    rows = [
        (tree_id, turn, turn - 1, "user", str(turn), 0.0)
        for tree_id in (1, 2, 3)
        for turn in range(tree_id)
    ]
    parts_df = format_conversations(
        make_messages_df(spark, rows), turns_per_part=2
    ).select("tree_id", "part", "n_parts", "text")
    assert sorted(map(tuple, parts_df.collect())) == [
        (1, 0, 1, "<s>[INST]0[/INST]"),
        (2, 0, 1, "<s>[INST]0[/INST][INST]1[/INST]"),
        (3, 0, 2, "<s>[INST]0[/INST][INST]1[/INST]"),
        (3, 1, 2, "[INST]2[/INST]"),
    ]


@pytest.mark.parametrize("per_tree", [2, None])
def test_best_branches_match_reference_tree_traversal(spark, per_tree):
    rng, rows, expected = random.Random(0), [], {}
    for tree_id in range(12):
        parents = [None] + [
            rng.randrange(max(0, node - 1 - tree_id), node) for node in range(1, 40)
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (tree_id, node, parent, "user", str(node), scores[node])
            for node, parent in enumerate(parents)
        ]
        branches = [[leaf] for leaf in range(40) if leaf not in parents]
        for branch in branches:
            while parents[branch[0]] is not None:
                branch.insert(0, parents[branch[0]])
        branches.sort(
            key=lambda branch: (
                -sum(scores[node] for node in branch) / len(branch),
                -len(branch),
                branch[-1],
            )
        )
        expected |= {
            (tree_id, branch[-1]): list(map(str, branch))
            for branch in branches[:per_tree]
        }
    assert (
        paths(select_best_branches(make_messages_df(spark, rows), per_tree)) == expected
    )


def test_handles_orphans_cycles_and_duplicate_ids(spark):
    messages = [
        (1, 1, 99, "orphan"),
        (1, 2, 1, "b"),
        (1, 2, 1, "a"),
        (1, None, 1, "nameless"),
        (None, 2, 1, "treeless"),
    ]
    messages += [
        (2, 1, 2, "circle"),
        (2, 2, 1, "circle"),
        (2, 3, 2, "below"),
        (2, 4, 4, "itself"),
        (2, 5, None, None),
    ]
    rows = [
        (tree_id, message_id, parent_id, None, text, float("nan"))
        for tree_id, message_id, parent_id, text in messages
    ]
    actual = paths(select_best_branches(make_messages_df(spark, rows), None))
    assert actual == {(1, 2): ["orphan", "a"], (None, 2): ["treeless"], (2, 5): [""]}


def test_handles_empty_input(spark):
    assert_round_trip(spark, [])
