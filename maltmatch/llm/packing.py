"""Pack documents into training sequences along a space-filling curve.

Each document's hashed bag of tokens is randomly projected to a few dimensions, and the corpus is
sorted by the Hilbert key of that point, which clusters documents with similar vocabulary. Their
tokens are then concatenated and split into sequences, so only the last sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltmatch.llm.batches import (
    split_batches,
    to_binary_array,
    expand_sizes,
    flatten_values,
    sizes_to_offsets,
    mix64,
)
from maltmatch.llm.documents import to_keyed_texts
from maltmatch.llm.hilbert import hilbert_keys
from maltmatch.llm.tokenizing import BatchEncoder, Vocabulary
from maltmatch.workspace import (
    default_spark_conf,
    materialize,
    get_target_partition_count,
)

SEQUENCE_TOKENS = 2048
HASHED_FEATURES = 512
CURVE_DIMENSIONS = 4

# The encoder accumulates words across batches, so large batches would only use more memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_CURVE_ORDER = ["curve_key", "doc_id", "digest", "row"]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    dimensions: int = CURVE_DIMENSIONS,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document segment within a sequence.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` ids in total. A
    segment covers ``length`` ids from ``start``, stored in ``ids`` as little-endian unsigned 32-bit
    integers. It begins at ``offset`` in sequence ``sequence_id``. Sequences are numbered from 0 in
    curve order, and all but the last contain exactly ``sequence_tokens`` ids.

    A null or empty text encodes to just the end id, and a long text spans as many sequences as
    needed. Ties on ``curve_key`` are broken by document id, nulls first. Duplicate rows are each
    packed, other columns are ignored, and an empty input gives an empty result. The result does not
    depend on how the input is partitioned.
    """
    if sequence_tokens < 1 or not 2 <= dimensions <= 63 or not 0 <= end_id < 2**32:
        raise ValueError(
            "need a positive sequence length, 2 to 63 dimensions and a 32-bit end id"
        )
    id_dtype = np.min_scalar_type(max(vocabulary.size, end_id))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, bounds in BatchEncoder(vocabulary, id_dtype).encode(batches):
            curve_keys = compute_hilbert_keys(
                ids, bounds, vocabulary.size, dimensions, seed
            )
            terminated_ids = to_binary_array(
                np.insert(ids, bounds[1:], end_id), bounds + range(len(bounds))
            )
            doc_id, digest = rows["doc"].flatten()
            yield pa.record_batch(
                {
                    "doc_id": doc_id,
                    "digest": digest,
                    "curve_key": curve_keys,
                    "ids": terminated_ids,
                }
            )
        pa.default_memory_pool().release_unused()

    encoded = (
        to_keyed_texts(docs)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(encode, "doc_id long, digest long, curve_key long, ids binary")
        .withColumn("doc_tokens", F.expr(f"length(ids) DIV {id_dtype.itemsize}"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    with default_spark_conf(docs.sparkSession, _SMALL_BATCH_CONF):
        encoded = materialize(encoded)

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _pieces(batch, id_dtype, sequence_tokens)
            for batch in split_batches(batches, "ids")
        )

    with_positions = encoded.join(_compute_token_offsets(encoded), "row")
    return with_positions.select("doc_id", "curve_key", "ids", "position").mapInArrow(
        split_into_segments,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
        " offset long, curve_key long",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Aggregate :func:`pack_documents` segments into ``(sequence_id, n_tokens, ids, boundaries)``.

    ``boundaries`` holds the segment start offsets, for attention masks. ``ids`` is right-padded to
    ``sequence_tokens`` with ``pad_id``, unless its length is already a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        F.sort_array(F.collect_list("offset")).alias("boundaries"),
    )
    padded = F.rpad("ids", 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little")))
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
    )


def compute_hilbert_keys(
    ids: np.ndarray, bounds: np.ndarray, vocab_size: int, dimensions: int, seed: int
) -> np.ndarray:
    """Compute each document's Hilbert key from the concatenated token ids and document offsets."""
    n_docs = len(bounds) - 1
    feature_by_id = (
        mix64(np.arange(vocab_size, dtype=np.uint64)) % HASHED_FEATURES
    ).astype(np.int16)
    flat_indices = (
        np.repeat(np.arange(n_docs) * HASHED_FEATURES, np.diff(bounds))
        + feature_by_id[ids]
    )
    vectors = np.sqrt(
        np.bincount(flat_indices, minlength=n_docs * HASHED_FEATURES).reshape(
            n_docs, -1
        )
    )
    # Mean-centre each vector so it reflects distinctive features rather than document length.
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    directions = np.random.default_rng(seed).standard_normal(
        (dimensions, HASHED_FEATURES)
    )
    points = np.column_stack(
        [(vectors * direction).sum(axis=1) for direction in directions]
    )
    # Coordinates are roughly standard normal, so a logistic function spreads them over the grid.
    bits = 63 // dimensions
    grid_coords = (2**bits - 1) / (1 + np.exp(-1.7 * points))
    return hilbert_keys(np.rint(grid_coords), bits)


def _compute_token_offsets(encoded: DataFrame) -> DataFrame:
    """Return ``(row, position)``: the number of tokens before each document in curve order.

    Range partitioning splits the curve evenly, even across documents with equal curve keys. Only
    one total per partition is collected to the driver.
    """
    n_partitions = get_target_partition_count(encoded.sparkSession)
    partitioned = materialize(
        encoded.select(*_CURVE_ORDER, "doc_tokens")
        .repartitionByRange(n_partitions, *_CURVE_ORDER)
        .withColumn("stretch", F.spark_partition_id())
    )
    partition_totals = np.zeros(n_partitions, np.int64)
    for partition_id, n_tokens in (
        partitioned.groupBy("stretch").sum("doc_tokens").collect()
    ):
        partition_totals[partition_id] = n_tokens
    partition_offset = F.get(F.lit(sizes_to_offsets(partition_totals)), "stretch")
    window = Window.partitionBy("stretch").orderBy(*_CURVE_ORDER)
    position = partition_offset + F.sum("doc_tokens").over(window) - F.col("doc_tokens")
    return partitioned.repartitionById(n_partitions, "stretch").select(
        "row", position.alias("position")
    )


def _pieces(
    docs: pa.RecordBatch, id_dtype: np.dtype, sequence_tokens: int
) -> pa.RecordBatch:
    ids, bounds = flatten_values(docs["ids"], id_dtype)
    doc_tokens = np.diff(bounds)
    doc_start = docs["position"].to_numpy()
    doc_end = doc_start + doc_tokens
    doc_index, segment_index = expand_sizes(
        (doc_end - 1) // sequence_tokens - doc_start // sequence_tokens + 1
    )
    sequence_id = doc_start[doc_index] // sequence_tokens + segment_index
    segment_start = np.maximum(sequence_id * sequence_tokens, doc_start[doc_index])
    length = (
        np.minimum((sequence_id + 1) * sequence_tokens, doc_end[doc_index])
        - segment_start
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_index),
            "start": segment_start - doc_start[doc_index],
            "length": length,
            "ids": to_binary_array(ids.astype("<u4"), sizes_to_offsets(length)),
            "doc_tokens": doc_tokens[doc_index],
            "sequence_id": sequence_id,
            "offset": segment_start % sequence_tokens,
            "curve_key": docs["curve_key"].take(doc_index),
        }
    )
