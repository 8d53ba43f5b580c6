"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002)."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.llm.batches import expand_sizes, apply_text_udf
from maltmatch.llm.documents import to_keyed_texts, select_distinct_documents
from maltmatch.llm.hamming import find_spanning_edges
from maltmatch.llm.words import NON_SPACE_LOWER_TABLE, TokenizedWords, hash_values
from maltmatch.operators.graphs import find_connected_components
from maltmatch.operators.skew import salted_join, with_group_minimum
from maltmatch.workspace import materialize, release_tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    counting duplicates and with A-Z lowercased. Text shorter than ``shingle_words`` words forms a
    single shingle. Null text or text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_udf(
        functools.partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        text,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int | None = None,
) -> DataFrame:
    """Return ``(doc, fingerprint, leader)`` per row; ``doc`` and ``leader`` are document keys.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``leader`` is the
    document with the smallest ``doc_id`` in the row's connected component. Texts without words get
    no special treatment. Null ids sort last when choosing the leader, and ties between equal ids
    are broken by digest. Duplicate rows each get the same result, other columns are ignored, and
    empty input gives an empty result. ``segments`` only affects performance. Long texts are not
    truncated, and only their fingerprints leave the task.
    """
    fingerprint_col = compute_simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(to_keyed_texts(docs).select("doc", fingerprint_col))
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    components = find_connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, segments)
    )
    release_tables(distinct_fingerprints)

    components = components.withColumnRenamed("member", "fingerprint")
    assignments = salted_join(fingerprints, components, ["fingerprint"], "doc", "left")
    assignments = materialize(
        assignments.withColumn("group_id", F.coalesce("group_id", "fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc.doc_id").alias("anonymous"), "doc")
    with_leader = with_group_minimum(
        assignments, ["group_id"], sort_key, "doc", "first"
    )
    return with_leader.select("doc", "fingerprint", F.col("first.doc").alias("leader"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per :func:`near_duplicate_groups` group: the leader, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return select_distinct_documents(docs, groups.filter("doc = leader"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedWords(texts, NON_SPACE_LOWER_TABLE)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    text_idx, positions = expand_sizes(n_shingles)
    starts = words.bounds[text_idx] + positions
    hashes = hash_values(
        words.phrases(starts, starts + shingle_sizes[text_idx]), len(starts)
    )

    # Histogramming byte values takes 8 passes over the hashes, versus 64 for counting bits.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = text_idx * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
