"""Executor-side helpers for processing Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from maltmatch.functions.arrays import ArrowColumn, find_run_starts

# Target bytes of text per slice. Texts are never split, so peak memory scales with the longest one.
SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and position within its segment."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(sizes)[segment_indices],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices that exceed ``limit`` by less than their last row's size."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], limit):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: DataType | str, text: Column
) -> Column:
    """Apply ``func`` to slices of ``text`` as an Arrow UDF, treating nulls as empty strings."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return F.arrow_udf(apply_in_slices, result_type)(F.coalesce(text, F.lit("")))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_values(
    column: ArrowColumn, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column without nulls into a ``dtype`` array and value offsets."""
    values = column.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and offsets; the inverse of :func:`flatten_values`."""
    offsets_buffer = pa.array(
        np.asarray(offsets) * flat.itemsize, pa.int32()
    ).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of each run of consecutive equal keys, and the run offsets."""
    starts = find_run_starts(keys)
    return keys[starts], np.append(starts, len(keys))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of unsigned 64-bit hashes.

    ``sort`` is several times faster than ``argsort``, so each index is packed into the low bits of
    its hash for a first pass. The exact stable sort then runs on nearly sorted input.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    approx_order = (np.sort(packed) & index_mask).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]
