"""Assemble multiline CSV records from files that are read as lines in parallel splits.

A quote opens a field only at the start of that field; elsewhere in an unquoted field it is literal
text. A line that leaves a quoted field open is merged with the following lines only if they close
it correctly. Otherwise it is a malformed single-line record, and the following lines are treated
as separate records.

Record numbering needs no lookahead. Every line is provisionally counted as a record, even inside
an open field, and the line that closes the field subtracts the continuation lines (``swallowed``).
An unterminated field therefore leaves all record numbers correct, and no lines outside it have to
be reread or reshuffled.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.arrays import find_run_starts
from maltmatch.functions.text import CSV_FIELD, CSV_QUOTED_TEXT, strip_trailing_cr
from maltmatch.workspace import materialize

# These match, in order: a line that starts outside quotes and leaves a field open, a line that
# starts inside quotes and ends the record, and a line that starts and ends inside quotes.
_OPENS_QUOTE_PATTERN = rf'\A(?:{CSV_FIELD},)*+"{CSV_QUOTED_TEXT}\z'
_CLOSES_QUOTE_PATTERN = rf'\A{CSV_QUOTED_TEXT}"(?:,{CSV_FIELD})*+\z'
_STAYS_QUOTED_PATTERN = (
    rf'\A{CSV_QUOTED_TEXT}(?:",(?:{CSV_FIELD},)*+"{CSV_QUOTED_TEXT})?\z'
)

# Parse state per line: whether it continues a quoted field, whether it ends inside one, the split's
# running record count, and how many of those are continuation lines of the current record.
_PARSE_STATE_FIELDS = {
    "continues": "boolean",
    "ends_inside": "boolean",
    "records": "long",
    "swallowed": "long",
}


def assemble_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each file's first record and the remaining records, as ``(file, record_no, line)``.

    Records are numbered from 0 within each file, skipping blank ones. Only first lines and lines
    of multiline or unterminated fields are regrouped, and both results share that aggregation.
    """
    numbered = _assign_record_numbers(lines.select("seq.*", "line"))
    needs_merge = F.expr("continues OR ends_inside OR record_no = 0")
    merged = materialize(
        _merge_multiline_records(numbered.filter("notable").filter(needs_merge))
    )
    records = (
        numbered.filter(~needs_merge)
        .select(merged.columns)
        .union(merged.filter("record_no > 0"))
    )
    headers = merged.filter("record_no = 0")
    line = strip_trailing_cr(F.col("line"))
    return headers.withColumn("line", line), records.withColumn("line", line)


def _merge_multiline_records(numbered: DataFrame) -> DataFrame:
    """Merge the lines of a closed quoted field into one record; keep other lines separate.

    An unterminated field may span a whole file, so the check for a closing line runs per split.
    """
    record_window = "OVER (PARTITION BY file, split, record_no - swallowed)"
    closes = F.expr(f"bool_or(NOT ends_inside) {record_window} OR closes_later")
    lines = numbered.withColumn("closes", closes).filter(
        F.col("closes") | _is_non_blank(F.col("line"))
    )
    record_no = F.expr("record_no - IF(closes, swallowed, 0)").alias("record_no")
    parts = F.sort_array(F.collect_list(F.struct("split", "row", "line")))
    return lines.groupBy("file", record_no).agg(
        F.array_join(parts["line"], "\n").alias("line")
    )


def _is_non_blank(line: Column) -> Column:
    return ~line.isin("", "\r")


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``record_no`` and the ``_PARSE_STATE_FIELDS`` columns. Input must be in read order.

    A line inside a quoted field gets the number it would have if the field were never closed;
    ``closes_later`` flags lines whose field closes in a later split. A split's initial quote state
    is unknown, so it is parsed both as starting outside and inside quotes. ``notable`` flags lines
    that may need regrouping in either case.
    """
    line = F.col("line")
    has_quote = F.col("line").contains('"')
    line_flags = F.struct(
        F.xxhash64("file", "split").alias("split"),
        _is_non_blank(line).alias("filled"),
        (has_quote & line.rlike(_OPENS_QUOTE_PATTERN)).alias("opens"),
        (has_quote & strip_trailing_cr(line).rlike(_CLOSES_QUOTE_PATTERN)).alias(
            "closes"
        ),
        (~has_quote | line.rlike(_STAYS_QUOTED_PATTERN)).alias("stays_open"),
    )
    state_type = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _PARSE_STATE_FIELDS.items())}>"
    parse_udf = F.arrow_udf(
        _parse_both_quote_states, f"outside {state_type}, inside {state_type}"
    ).asNondeterministic()
    may_need_merge = (
        "outside.continues OR outside.ends_inside OR outside.records <= 1"
        " OR (split > 0 AND (inside.continues OR inside.ends_inside))"
    )
    parsed = materialize(
        lines.withColumn("readings", parse_udf(line_flags))
        .select("file", "split", "row", "line", "readings.*")
        .withColumn("notable", F.expr(may_need_merge))
    )
    resolved_state = {
        name: F.expr(f"IF(inherited, inside.{name}, outside.{name})")
        for name in _PARSE_STATE_FIELDS
    }
    return (
        parsed.join(materialize(_compute_split_states(parsed)), ["file", "split"])
        .withColumns(resolved_state)
        .filter(F.col("continues") | _is_non_blank(line))
        .withColumn("record_no", F.expr("earlier + records - 1"))
        .withColumn("closes_later", F.expr("records - swallowed <=> carried_over"))
    )


def _compute_split_states(parsed: DataFrame) -> DataFrame:
    """Resolve state across each file's splits, using windows over one summary row per split.

    ``inherited`` is true if the split starts inside quotes, ``earlier`` counts the records in
    preceding splits, and ``carried_over`` is the split's running count at the record, if any, that
    a later split completes.
    """
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding = f"OVER (PARTITION BY file ORDER BY split {frame})"
    following = f"OVER (PARTITION BY file ORDER BY split DESC {frame})"
    closes_inherited = "inside.records = inside.swallowed AND NOT inside.ends_inside"
    summaries = parsed.groupBy("file", "split").agg(
        F.max_by("outside", "row").alias("outside"),
        F.max_by("inside", "row").alias("inside"),
        F.expr(f"bool_or({closes_inherited}) AS closes"),
    )
    # A split's final quote state is independent of, equal to, or the inverse of its initial state.
    derived_columns = {
        "flipped": f"count_if(outside.ends_inside > inside.ends_inside) {preceding} % 2 = 1",
        "ends_alike": "outside.ends_inside = inside.ends_inside",
        "settled": "IF(ends_alike, inside.ends_inside != flipped, NULL)",
        "inherited": f"nvl(last(settled, true) {preceding}, false) != flipped",
        "ending": "IF(inherited, inside, outside)",
        "fate": "IF(NOT closes AND inside.records = inside.swallowed, NULL, closes)",
        "completed": f"ending.ends_inside AND nvl(last(fate, true) {following}, false)",
        "total": "ending.records - IF(ending.ends_inside AND NOT completed, 0, ending.swallowed)",
        "earlier": f"nvl(sum(total) {preceding}, 0)",
        "carried_over": "IF(completed, total, NULL)",
    }
    for name, expression in derived_columns.items():
        summaries = summaries.withColumn(name, F.expr(expression))
    return summaries.select("file", "split", "inherited", "earlier", "carried_over")


def _parse_both_quote_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    current_split, parsers = None, []
    for batch in batches:
        split_ids, *line_flags = (
            field.to_numpy(zero_copy_only=False) for field in batch.flatten()
        )
        chunks = []
        for start, stop in itertools.pairwise(
            [*find_run_starts(split_ids), len(split_ids)]
        ):
            if split_ids[start] != current_split:
                current_split, parsers = split_ids[start], [
                    _ParserState(inside=False),
                    _ParserState(inside=True),
                ]
            states = [
                parser.read(*(flag[start:stop] for flag in line_flags))
                for parser in parsers
            ]
            chunks.append(pa.StructArray.from_arrays(states, ["outside", "inside"]))
        yield pa.concat_arrays(chunks)


@dataclass
class _ParserState:
    """Running parser state for a split. ``records`` includes ``swallowed`` continuation lines."""

    inside: bool
    records: int = 0
    swallowed: int = 0

    def read(
        self,
        non_blank: np.ndarray,
        opens: np.ndarray,
        closes: np.ndarray,
        stays_open: np.ndarray,
    ) -> pa.StructArray:
        """Advance over the next lines and return the ``_PARSE_STATE_FIELDS`` for each."""
        index = np.arange(len(opens))
        can_continue = closes | stays_open
        open_if_inside = np.where(can_continue, stays_open, opens)
        flip_parity = np.cumsum(opens & ~open_if_inside) % 2 == 1
        last_reset = np.maximum.accumulate(np.where(opens == open_if_inside, index, -1))
        ends_inside = (
            np.append(opens ^ flip_parity, self.inside)[last_reset] ^ flip_parity
        )
        continues = np.append(self.inside, ends_inside[:-1]) & can_continue

        total_continuations = np.cumsum(non_blank & continues)
        record_start = np.maximum.accumulate(np.where(continues, -1, index))
        continuations = (
            total_continuations
            - np.append(total_continuations, -self.swallowed)[record_start]
        )
        correction = np.where(ends_inside, 0, continuations)
        records = self.records + np.cumsum(non_blank - correction) + correction

        self.inside = ends_inside[-1]
        self.records, self.swallowed = (
            records[-1] - correction[-1],
            continuations[-1] - correction[-1],
        )
        state_arrays = continues, ends_inside, records, continuations
        return pa.StructArray.from_arrays(state_arrays, list(_PARSE_STATE_FIELDS))
