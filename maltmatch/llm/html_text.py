"""Extracting the main text of web pages using shallow features (Kohlschütter et al., 2010).

A page is a flat sequence of text blocks. A decision tree keeps or drops each block based on the
word counts and link densities of the block and its context. No hand-written rules supplement the
tree: it learns from the labels how reliable the markup hints are. The tree is evaluated as a SQL
expression over each page's array of blocks, so no shuffle is needed.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.llm.batches import sizes_to_offsets, apply_text_udf, to_struct_array
from maltmatch.llm.decision_tree import Tree, tree_to_sql, fit_tree
from maltmatch.llm.documents import columns_except, text_or_empty
from maltmatch.llm.html_features import BlockFeatures, extract_block_features

FEATURES = BlockFeatures._fields


@dataclass(frozen=True)
class MainTextExtractor:
    tree: Tree

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_blocks: int = 100_000,
        max_depth: int = 14,
        min_leaf: int = 3,
        features: Collection[str] = FEATURES,
    ) -> "MainTextExtractor":
        """Train on pages ``(html, text)``, where each line of ``text`` is a block to keep.

        At most ``max_blocks`` blocks are sampled, by hash. Pages with a null ``text`` are treated
        as unlabelled, and if there are no labelled blocks the tree drops everything. The tree may
        split on any of the ``features``.
        """
        blocks = labelled.filter(F.col("text").isNotNull()).select(
            F.split("text", "\n").alias("lines"),
            F.explode(extract_text_blocks("html")).alias("block"),
        )
        sample = (
            blocks.select(
                F.array_contains("lines", F.col("block.text")).alias("label"), "block.*"
            )
            .withColumn("text", F.xxhash64("text", *features))
            .orderBy("text", "label")
            .limit(max_blocks)
            .toArrow()
        )
        values = {name: sample[name].to_numpy() for name in features}
        return cls(fit_tree(values, sample["label"].to_numpy(), max_depth, min_leaf))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main content blocks of each row's ``html``, one per line.

        Character references are decoded, and whitespace within a block is collapsed. A null or
        empty page, or one without an article, yields an empty string. Very long or deeply nested
        pages are parsed in full, in linear time. All rows, including duplicates, and all columns
        are preserved, except that an existing ``text`` column is replaced.
        """
        blocks = pages.select(
            *columns_except(pages, ["text"]), extract_text_blocks("html").alias("text")
        )
        main_blocks = F.expr(
            f"filter(text, _block -> {tree_to_sql(self.tree, '_block')})"
        )
        return blocks.withColumn("text", F.array_join(main_blocks["text"], "\n"))


def extract_text_blocks(html_col: str) -> Column:
    """Parse ``html_col`` into an array of blocks, each a struct of ``text`` and ``FEATURES``."""
    fields = ", ".join(f"{name}: double" for name in FEATURES)
    source = F.make_valid_utf8(text_or_empty(html_col))
    return apply_text_udf(
        _extract_block_arrays, f"array<struct<text: string, {fields}>>", source
    )


def _extract_block_arrays(sources: pa.Array) -> pa.Array:
    pages = list(map(extract_block_features, sources.to_pylist()))
    texts = pa.array([text for page in pages for text, _ in page], pa.string())
    values = np.array([features for page in pages for _, features in page], float)
    columns = dict(zip(FEATURES, values.reshape(-1, len(FEATURES)).T, strict=True))
    offsets = pa.array(sizes_to_offsets(list(map(len, pages))), pa.int32())
    return pa.ListArray.from_arrays(offsets, to_struct_array(text=texts, **columns))
