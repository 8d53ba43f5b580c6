"""Synthetic test documents covering edge cases found in real corpora."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka lo mi nu pe ta wi ho la na".split(),
    "bb": "str ung sch eit ver ach ür öl ck tz".split(),
    "cc": "да ни ко ст ра во ле пр ть ый".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate synthetic text with varying word lengths and up to three sentences per line."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4], k=n_words)
    words = ["".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "a b c",
    "a a a a",
    "  padded, and\r\nsplit\n\nover\n \nlines\nover\n",
    "nul\0inside and\u00a0other\u2003spaces\x1c\x85here",
    "ÉCOLE école İstanbul ΣΟΦΟΣ e\u0301 日本語の文 😀😀",
    "1234 5678 #*$%&|<> ...",
    "x" * 700,
    "ab " * 300,
    generate_text(1, 80),
    generate_text(1, 80),
    generate_text(1, 80).upper(),
    generate_text(2, 120, "bb"),
    generate_text(3, 120, "cc"),
    None,
]

# Longer than the text chunk that a task processes at a time.
LONG_TEXT = generate_text(4, 190_000)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] = (),
    **columns,
) -> DataFrame:
    """Create a multi-partition documents DataFrame, numbered from 0 unless ``ids`` are given."""
    ids = pa.array(ids or range(len(texts)), pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    return df.selectExpr(
        "*", *[f"'x' AS `{n}`" for n in ("doc", "row", "_salt", "a.b", *names)]
    )
