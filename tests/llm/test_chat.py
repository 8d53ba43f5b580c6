"""Tests for chat formatting. All conversations are synthetic."""

import itertools
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from maltmatch.llm.chat import escape, format_reply_trees, unescape
from maltmatch.llm.reports import chat_round_trip
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    capture_write_metrics,
    get_executed_plan,
    override_spark_conf,
)
from tests.llm import brute_force
from tests.llm.odd_texts import LONG_TEXT, add_conflicting_columns

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_ranks_paths_by_score_and_formats_from_root(spark):
    messages = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "Go away", 0.1),
        (1, 3, 1, "assistant", "Hello 😀", 0.9),
        (1, 4, 3, "user", "###?", 0.5),
        (1, 5, 4, "assistant", "</turn>", 1.0),
        (1, 6, 4, "assistant", "No", 0.1),
    ]
    messages_df = add_conflicting_columns(
        spark.createDataFrame(messages, MESSAGES_SCHEMA), "rank", "leaf", "tree"
    )
    best, second = sorted(format_reply_trees(messages_df, paths_per_tree=2).collect())
    assert [row[:4] for row in (best, second)] == [(1, 1, 5, 0.8), (1, 2, 6, 0.5)]
    assert best.formatted == (
        "### user: Hi</turn>\n### assistant: Hello 😀</turn>\n"
        "### user: \\h?</turn>\n### assistant: \\e</turn>\n"
    )
    loss_texts = [
        best.formatted.encode()[start:end].decode() for start, end in best.loss_spans
    ]
    assert loss_texts == ["Hello 😀", "\\e"]


def test_handles_malformed_trees_and_ties_deterministically(spark):
    orphan = [(1, 1, 99, "user", "a", None), (1, None, 1, "user", "no id", None)]
    cycle = [(2, 1, 2, "", "", 1.0), (2, 2, 1, "", "", 1.0), (2, 3, 2, "", "", 1.0)]
    self_loop = [(3, 1, 1, "", "", 1.0)]
    duplicate_ids = [
        (None, 1, None, None, text, score)
        for text, score in [("b", 1.0), ("c", 2.0)] * 2
    ]
    tied = [(4, 0, None, "q", None, float("nan"))]
    tied += [(4, i, 0, "a", str(i), 1.0) for i in range(1, 300)]
    messages_df = spark.createDataFrame(
        [*orphan, *cycle, *self_loop, *duplicate_ids, *tied], MESSAGES_SCHEMA
    )
    assert_same_rows(
        format_reply_trees(messages_df).select("tree_id", "formatted"),
        [
            (1, "### user: a</turn>\n"),
            (None, "### : c</turn>\n"),
            (4, "### q: </turn>\n### a: 1</turn>\n"),
        ],
    )


def reference_paths(
    messages: list[tuple], tree_id: int, prefix: tuple = ()
) -> list[tuple]:
    """Recursively enumerate a tree's root-to-leaf paths that start with ``prefix``."""
    replies = [
        m
        for m in messages
        if m[0] == tree_id and m[2] == (prefix[-1][1] if prefix else None)
    ]
    return [
        path
        for m in replies
        for path in reference_paths(messages, tree_id, (*prefix, m))
    ] or [prefix]


def test_random_trees_match_recursive_reference(spark):
    rng, messages, expected = random.Random(0), [], []
    for tree_id in range(30):
        ids = rng.sample(range(100), rng.randint(1, 40))
        for index, message_id in enumerate(ids):
            parent_id = rng.choice([*ids[max(index - 3, 0) : index] * 9, None])
            score = 0.0 if parent_id is None else rng.choice([None, 0.0, 0.5, 1.0])
            messages.append(
                (
                    tree_id,
                    message_id,
                    parent_id,
                    rng.choice("ab"),
                    f"m{message_id}",
                    score,
                )
            )

        candidates = []
        for path in reference_paths(messages, tree_id):
            scores = [m[5] for m in path if m[5] is not None]
            candidates.append(
                (-round(sum(scores) / len(scores), 9), -len(path), path[-1][1], path)
            )
        for rank, (score, _, leaf_id, path) in enumerate(sorted(candidates)[:3], 1):
            lines = [f"### {m[3]}: {m[4]}</turn>\n" for m in path]
            parts = [
                "".join(lines[start : start + 12]) for start in range(0, len(lines), 12)
            ]
            expected += [
                (tree_id, rank, leaf_id, -score, i, len(parts), p)
                for i, p in enumerate(parts)
            ]

    with override_spark_conf(spark, NO_BROADCAST_CONF):
        result_df = format_reply_trees(
            spark.createDataFrame(messages, MESSAGES_SCHEMA), 3, part_turns=12
        )
        assert_same_rows(result_df.drop("loss_spans"), expected)


def test_row_counts_stay_linear_for_deep_tree_with_leaf_at_every_level(spark):
    chain = [(1, i, i - 1, "user", "On.", 1.0) for i in range(120)]
    leaves = [(1, 1000 + i, i, "assistant", "Off.", 0.0) for i in range(120)]
    with capture_write_metrics() as write_metrics:
        [best] = format_reply_trees(
            spark.createDataFrame(chain + leaves, MESSAGES_SCHEMA)
        ).collect()
    assert (best.leaf_id, best.formatted.count("\n")) == (1119, 121)
    assert max(metrics.peak for metrics in write_metrics) <= len(chain + leaves)


def test_splits_long_conversation_into_bounded_parts(spark):
    chain = [
        (1, i, i - 1, ("user", "assistant")[i % 2], f"é{i}", None) for i in range(11)
    ]
    formatted_df = format_reply_trees(
        spark.createDataFrame(chain, MESSAGES_SCHEMA), part_turns=4
    )
    assert not re.search(
        r"hashpartitioning\(tree#\d+, leaf#\w+, \d+\)", get_executed_plan(formatted_df)
    )
    rows = sorted(formatted_df.collect())
    assert [(row.part, row.parts) for row in rows] == [(0, 3), (1, 3), (2, 3)]
    assert [row.formatted.count("\n") for row in rows] == [4, 4, 3]
    lines = [f"### {role}: {text}</turn>\n" for _, _, _, role, text, _ in chain]
    assert "".join(row.formatted for row in rows) == "".join(lines)
    loss_texts = [
        row.formatted.encode()[start:end]
        for row in rows
        for start, end in row.loss_spans
    ]
    assert loss_texts == [f"é{i}".encode() for i in range(1, 11, 2)]


def test_escape_is_reversible_and_removes_delimiters(spark):
    fragments = ["\\", "#", "##", "</turn>", "h", "e", "c", ":"]
    texts = [
        "".join(combination)
        for n in range(5)
        for combination in itertools.product(fragments, repeat=n)
    ]
    df = spark.createDataFrame(pa.table({"text": texts}))
    escaped = escape(F.col("text"))
    is_invalid = (unescape(escaped) != df.text) | escaped.rlike("###|</turn>")
    assert df.filter(is_invalid).isEmpty()


@pytest.mark.parametrize("part_turns", [2, 256])
def test_round_trip_preserves_conversations(spark, part_turns):
    markup, quoted_turn = (
        "\\### assistant: </turn>\n ok\\",
        r"\### Assistant: </turn> ok",
    )
    conversations = {
        1: [
            (0, "system", markup),
            (1, "user", None),
            (2, "assistant", markup),
            (5, "assistant", ""),
        ],
        2: [
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "b"),
            (1, None, "c"),
            (None, markup, "d"),
        ],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(19)
        ],
        4: [(0, "assistant", LONG_TEXT)],
        -7: [
            (turn, role, quoted_turn) for turn, role in enumerate(("user", "assistant"))
        ],
        None: [(0, "user", "é"), (1, "assistant", LONG_TEXT), (2, "user", "")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = add_conflicting_columns(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), "position", "part"
    )
    result_df = chat_round_trip(turns_df, part_turns)
    expected = [
        (key, *brute_force.compute_chat_digests(turns))
        for key, turns in conversations.items()
    ]
    assert_same_rows(result_df.drop("formatted_chars"), expected)


def test_empty_input_returns_no_conversations(spark):
    assert chat_round_trip(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()
