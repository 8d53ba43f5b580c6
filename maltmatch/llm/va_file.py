"""Nearest-centroid search with a vector approximation (VA) file (Weber, Schek and Blott, 1998).

Each dimension is quantized into cells, and a vector is approximated by its cell indices, using a
few bits per dimension. Lookup tables hold each cell's minimum and maximum contribution to the
distance from each centroid. Summing them gives an interval per centroid, and the exact vector is
needed only when the lowest intervals overlap. Distances are integers, so the result is exact.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_BITS = 6

# Equal-width cells span this many standard deviations around the mean; the outer two hold the tails.
_COVERED_DEVIATIONS = 3

# Vector-centroid pairs to compute bounds for at a time, small enough to fit in the CPU cache.
_PAIRS_PER_SLICE = 20_000


@dataclass(frozen=True)
class Cells:
    """Scalar quantizer: cell ``c`` of dimension ``d`` spans ``edges[d, c]`` up to the next edge."""

    edges: np.ndarray
    bits: int

    @classmethod
    def fit(cls, points: DataFrame, bits: int = CELL_BITS) -> "Cells":
        """Fit cells covering every ``vector`` in ``points``, using statistics over all rows."""
        if not 1 <= bits <= 8:
            raise ValueError("a cell is numbered by one to eight bits")
        components = points.select(F.posexplode("vector").alias("dimension", "value"))
        agg_exprs = [agg_fn("value") for agg_fn in (F.min, F.max, F.avg, F.stddev_pop)]
        stats = sorted(components.groupBy("dimension").agg(*agg_exprs).collect())
        _, minimum, maximum, mean, stddev = (
            np.array(stats, float).reshape(-1, 5).T[:, :, None]
        )
        z_scores = np.linspace(
            -_COVERED_DEVIATIONS, _COVERED_DEVIATIONS, 2**bits + 1
        )[1:-1]
        inner_edges = np.rint(mean + stddev * z_scores).clip(minimum, maximum)
        return cls(
            np.hstack([minimum, inner_edges, maximum + 1]).astype(np.int64), bits
        )

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        """Quantize each vector into a row of bit-packed cell indices."""
        cell_indices = np.empty(vectors.shape, np.uint8)
        for dimension, edges in enumerate(self.edges):
            cell_indices[:, dimension] = np.searchsorted(
                edges[1:-1], vectors[:, dimension], side="right"
            )
        cell_bits = np.unpackbits(
            cell_indices[:, :, None], axis=2, count=self.bits, bitorder="little"
        )
        return np.packbits(
            cell_bits.reshape(len(vectors), -1), axis=1, bitorder="little"
        )

    def numbers(self, approximations: np.ndarray, dimension: int) -> np.ndarray:
        """Unpack each approximation's cell index for one dimension."""
        byte_idx, shift = divmod(dimension * self.bits, 8)
        packed = approximations[:, byte_idx].astype(np.intp)
        if shift + self.bits > 8:
            packed |= approximations[:, byte_idx + 1].astype(np.intp) << 8
        return packed >> shift & (2**self.bits - 1)


class DistanceTables:
    """Distance-bound lookup tables, using 16 bytes per centroid, dimension and cell.

    They bound a vector's squared distance to each centroid minus that to the centroids' mean. This
    preserves the centroid ranking and cancels the vector's squared terms, which would otherwise
    dominate the interval width. The remainder is linear, so its extremes lie at a cell's endpoints.
    """

    def __init__(self, cells: Cells, centroids: np.ndarray):
        self.cells = cells
        self._count = max(len(centroids), 1)
        coords = centroids.T[:, None, :]
        mean = coords.sum(axis=2, keepdims=True) // self._count
        start_dist, end_dist = (
            (coords - mean) * (coords + mean - 2 * endpoints[:, :, None])
            for endpoints in (cells.edges[:, :-1], cells.edges[:, 1:] - 1)
        )
        self._tables = np.stack(
            [np.minimum(start_dist, end_dist), np.maximum(start_dist, end_dist)], axis=2
        )

    def intervals(self, approximations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds, each of shape ``(n_vectors, n_centroids)``."""
        bounds = np.zeros((len(approximations), *self._tables.shape[2:]), np.int64)
        for dimension, table in enumerate(self._tables):
            bounds += table.take(self.cells.numbers(approximations, dimension), axis=0)
        return bounds[:, 0], bounds[:, 1]

    def candidates(self, approximations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and centroid indices, in order, of the pairs the bounds cannot prune."""
        pairs = []
        slice_size = max(_PAIRS_PER_SLICE // self._count, 1)
        for start in range(0, len(approximations), slice_size):
            lower, upper = self.intervals(approximations[start : start + slice_size])
            row_idx, centroid_idx = np.nonzero(
                lower <= upper.min(axis=1, keepdims=True)
            )
            pairs.append((start + row_idx, centroid_idx))
        return tuple(np.hstack(pairs))
