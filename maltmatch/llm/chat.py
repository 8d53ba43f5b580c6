"""Convert reply trees into training conversations.

Path selection uses only ids and scores. During selection, a message's role and text are represented
by a compact ``content`` key; they are joined back from the input only for formatting.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.llm.documents import text_or_empty
from maltmatch.llm.reply_trees import NODE_KEY, select_top_paths
from maltmatch.operators.ranking import with_row_number, top_n
from maltmatch.operators.skew import salted_join
from maltmatch.workspace import materialize, materialize_result

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>"

# Conversations with more turns are split into multiple rows, which separate tasks can build.
MAX_TURNS_PER_PART = 256

# Escape sequences for delimiters that appear in a text or role. Backslashes are doubled.
_TEXT_ESCAPES = {TURN_START.strip(): r"\h", TURN_END: r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {ROLE_END.strip(): r"\c"}

_PART_COLUMNS = ("tree", "leaf", "rank", "score", "part", "parts")
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def format_reply_trees(
    messages: DataFrame,
    paths_per_tree: int = 1,
    trained_role: str = "assistant",
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Select the top root-to-leaf paths of each tree and format each as a conversation.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``. Paths are ranked by mean
    message score, then by length (longest first), then by lowest leaf id. The result has
    ``tree_id, rank, leaf_id, score, formatted`` and ``loss_spans``: the ``(start, end)`` UTF-8 byte
    offsets of every text from ``trained_role``. Each turn is formatted as ``### role: text</turn>``
    plus a newline. Delimiters in a role or text are escaped, and :func:`parse_turns` restores both.

    Each row holds at most ``part_turns`` turns, so no single task collects a very long
    conversation. To reassemble one, concatenate its ``parts`` rows ordered by the zero-based
    ``part``. Span offsets are relative to the start of each row.

    Null roles and texts are treated as empty, null scores are excluded from the mean, and a null
    ``tree_id`` is a valid key. A message with a null or missing parent is a root. Messages with a
    null id, or whose ancestors form a cycle, are excluded from all paths. Messages are deduplicated
    by id, keeping the highest score and breaking ties by digest. Other columns are ignored, and
    empty input returns an empty result.
    """
    normalized_df = messages.filter(F.col("message_id").isNotNull()).select(
        F.struct("tree_id").alias("tree"),
        F.col("message_id").alias("message"),
        F.col("parent_id").cast(messages.schema["message_id"].dataType).alias("parent"),
        F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score"),
        *_message_text_columns("message_id"),
    )

    def build_edges() -> DataFrame:
        dedup_order = [F.desc("score"), "parent", "content"]
        metadata_df = normalized_df.select(*NODE_KEY, "parent", "score", _content_key())
        return top_n(metadata_df, NODE_KEY, dedup_order, 1).drop("rank")

    return _format_top_paths(
        build_edges, normalized_df, paths_per_tree, trained_role, part_turns
    )


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Format linear conversations ``(conv_id, turn, role, text)`` like :func:`format_reply_trees`.

    Each conversation is treated as a tree with one unscored branch, where every row replies to the
    previous one. Rows are ordered by ``turn`` (nulls last), then role, text prefix and digest.
    Duplicate rows are therefore kept as repeated turns.
    """
    tree_key = F.struct(F.col("conv_id").alias("tree_id")).alias("tree")
    normalized_df = turns.select(tree_key, *_message_text_columns("turn"))

    def build_edges() -> DataFrame:
        metadata_df = normalized_df.select(
            "tree", _content_key(), "role", F.left("text", F.lit(16)).alias("opening")
        )
        turn_order = [
            F.asc_nulls_last("content.id"),
            "role",
            "opening",
            "content.digest",
        ]
        return with_row_number(metadata_df, ["tree"], turn_order).selectExpr(
            "tree",
            "position AS message",
            "nullif(position - 1, 0) AS parent",
            "double(NULL) AS score",
            "content",
        )

    return _format_top_paths(build_edges, normalized_df, 1, trained_role, part_turns)


def escape(text: Column, escapes: dict[str, str] = _TEXT_ESCAPES) -> Column:
    for delimiter, escape_sequence in {"\\": "\\\\", **escapes}.items():
        text = F.replace(text, F.lit(delimiter), F.lit(escape_sequence))
    return text


def unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for delimiter, escape_sequence in _ROLE_ESCAPES.items():
            segment = F.replace(segment, F.lit(escape_sequence), F.lit(delimiter))
        return segment

    return F.array_join(
        F.transform(F.split(text, re.escape("\\\\")), unescape_segment), "\\"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original ``(role, text)`` turns."""

    def parse_turn(turn: Column) -> Column:
        role, text = (F.split(turn, re.escape(ROLE_END), 2)[i] for i in (0, 1))
        role = F.substr(role, F.lit(len(TURN_START) + 1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END) + "\n"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated in order."""

    def extract_spans(encoded: Column) -> Column:
        segments = F.transform(
            loss_spans, lambda s: F.substr(encoded, s.start + 1, s.end - s.start)
        )
        return F.array_join(F.transform(segments.cast("array<string>"), unescape), "")

    # Encode once and slice by byte offset to keep extraction linear in the conversation length.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def _message_text_columns(id_column: str) -> list[Column]:
    role, text = (text_or_empty(name).alias(name) for name in ("role", "text"))
    return [F.col(id_column).alias("id"), role, text]


def _content_key() -> Column:
    return F.struct("id", F.xxhash64("role", "text").alias("digest")).alias("content")


def _turn_struct() -> Column:
    return F.struct("role", "text").alias("turn")


def _format_top_paths(
    build_edges: Callable[[], DataFrame],
    texts_df: DataFrame,
    paths_per_tree: int,
    trained_role: str,
    part_turns: int,
) -> DataFrame:
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    parts_df = materialize_result(
        texts_df.sparkSession,
        lambda: _build_path_parts(
            materialize(build_edges()), paths_per_tree, part_turns
        ),
    )
    large_trees_df = materialize(
        texts_df.groupBy("tree").count().filter(F.col("count") > part_turns)
    )
    small_tree_dfs, large_tree_dfs = (
        [df.join(large_trees_df, "tree", how) for df in (parts_df, texts_df)]
        for how in ("left_anti", "left_semi")
    )
    # Materialize large trees first so their shuffle files are freed before the rest is shuffled.
    large_turns_df = materialize(
        _join_turns_by_message(*large_tree_dfs), compression="zstd"
    )
    return _format_parts(
        _join_turns_by_tree(*small_tree_dfs).unionByName(large_turns_df), trained_role
    )


def _build_path_parts(
    edges_df: DataFrame, paths_per_tree: int, part_turns: int
) -> DataFrame:
    """Return one row per part of each selected path, with ``contents`` in root-to-leaf order."""
    root_to_leaf = F.sort_array(
        F.collect_list(F.struct("height", "content")), asc=False
    )
    return (
        select_top_paths(edges_df.drop("content"), paths_per_tree)
        .join(edges_df.select(*NODE_KEY, "content"), NODE_KEY)
        .withColumn("part", F.expr(f"(length - 1 - height) DIV {part_turns}"))
        .withColumn("parts", F.expr(f"(length - 1) DIV {part_turns} + 1"))
        .groupBy(*_PART_COLUMNS)
        .agg(root_to_leaf["content"].alias("contents"))
    )


def _join_turns_by_tree(parts_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Attach ``turns`` for trees that fit in one part, shuffling their texts only once."""
    by_tree = texts_df.repartition("tree").groupBy("tree")
    tree_turns_df = by_tree.agg(
        F.collect_list(F.struct(_content_key(), _turn_struct())).alias("own")
    )
    turns_expr = "transform(contents, key -> own[array_position(own.content, key) - 1].turn) AS turns"
    # Using a literal lets Spark prune this branch when a query filters for multi-part paths.
    single_part_df = parts_df.join(tree_turns_df, "tree").withColumn(
        "parts", F.lit(1).cast("long")
    )
    return single_part_df.selectExpr(*_PART_COLUMNS, turns_expr)


def _join_turns_by_message(parts_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Attach ``turns`` for large trees by joining texts per message, then grouping by part."""
    exploded_df = parts_df.select(
        *_PART_COLUMNS, F.posexplode("contents").alias("place", "content")
    )
    keyed_df = texts_df.select("tree", _content_key(), _turn_struct())
    deduped_df = top_n(keyed_df, ["tree", "content"], ["content"], 1).drop("rank")
    joined_df = salted_join(exploded_df, deduped_df, ["tree", "content"], "part")
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "turn")))
    return joined_df.groupBy(*_PART_COLUMNS).agg(sorted_turns["turn"].alias("turns"))


def _format_parts(parts_df: DataFrame, trained_role: str) -> DataFrame:
    suffix = TURN_END + "\n"

    def escape_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(TURN_START), escape(turn.role, _ROLE_ESCAPES), F.lit(ROLE_END)
        )
        is_trained = (turn.role == trained_role).alias("trained")
        return F.struct(
            header.alias("header"), escape(turn.text).alias("text"), is_trained
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.size + F.octet_length(turn.header)
        span = F.struct(
            start.alias("start"), (start + F.octet_length(turn.text)).alias("end")
        )
        spans = F.when(turn.trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((span.end + len(suffix)).alias("size"), spans.alias("spans"))

    initial_acc = F.expr("(0, array())").cast(
        f"struct<size: int, spans: {_SPANS_TYPE}>"
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.header, turn.text, F.lit(suffix))
    )
    return parts_df.withColumn("turns", F.transform("turns", escape_turn)).select(
        *(
            "tree.tree_id",
            "rank",
            F.col("leaf").alias("leaf_id"),
            "score",
            "part",
            "parts",
        ),
        F.array_join(lines, "").alias("formatted"),
        F.aggregate("turns", initial_acc, accumulate_spans).spans.alias("loss_spans"),
    )
