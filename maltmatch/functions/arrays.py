"""Arrow and NumPy helpers for processing batches of rows on executors."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Score matrix elements per batch, small enough to fit in the CPU cache.
MAX_BATCH_ELEMENTS = 250_000


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists or scalars to a matrix, a row per value."""
    values = pc.list_flatten(column) if pa.types.is_list(column.type) else column
    return values.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert to an Arrow list array with one flattened list per entry along the first axis."""
    offsets = np.arange(len(matrix) + 1) * int(np.prod(matrix.shape[1:]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())


def index_in(values: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(values, value_set)
        .fill_null(-1)
        .to_numpy(zero_copy_only=False)
        .astype(np.intp)
    )


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


def positions_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of consecutive equal keys."""
    starts = find_run_starts(keys)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))


def iter_range_batches(
    range_starts: np.ndarray, lengths: np.ndarray, batch_size: int = MAX_BATCH_ELEMENTS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand integer ranges, given by start and length, in batches of about ``batch_size`` values.

    Each batch is a pair of arrays: the range index of each value, and the values themselves.
    """
    offsets = np.cumsum(lengths) - lengths
    for start, stop in itertools.pairwise(
        [*find_run_starts(offsets // batch_size), len(lengths)]
    ):
        range_indices = np.repeat(np.arange(start, stop), lengths[start:stop])
        shift = range_starts[start:stop] - offsets[start:stop] + offsets[start]
        yield range_indices, np.arange(len(range_indices)) + np.repeat(
            shift, lengths[start:stop]
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm, leaving zero vectors unchanged."""
    norms = np.hypot.reduce(vectors, axis=-1, keepdims=True, initial=0.0)
    return vectors / np.where(norms > 0, norms, 1)


def top_n_per_row(
    keys: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and ranks of the ``n`` highest keys in each row.

    Ties are broken by lowest column index. NaN entries are never selected.
    """
    keys = np.fmax(keys, -np.inf)
    kth = max(keys.shape[1] - n, 0)
    cutoff = np.maximum(np.partition(keys, kth, axis=1)[:, kth], np.finfo(float).min)
    rows, columns = np.divmod(np.flatnonzero(keys >= cutoff[:, None]), keys.shape[1])

    # An entire row can tie at the cutoff, so keep at most n ties per row before sorting.
    is_excess_tie = keys[rows, columns] == cutoff[rows]
    is_excess_tie[is_excess_tie] = positions_within_runs(rows[is_excess_tie]) >= n
    rows = rows[~is_excess_tie]
    columns = columns[~is_excess_tie]

    columns = columns[np.lexsort((-keys[rows, columns], rows))]
    ranks = positions_within_runs(rows).astype(np.int32) + 1
    in_top_n = ranks <= n
    return rows[in_top_n], columns[in_top_n], ranks[in_top_n]
