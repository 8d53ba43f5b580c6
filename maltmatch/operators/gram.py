"""Sums over the common raters of each beer pair, without generating a row per co-rating.

These sums are the entries of the Gram matrix: the rating matrix times its transpose. Users are
partitioned into *shards* of bounded size, so a popular beer's raters are spread across all of them.
Each task multiplies one shard by its transpose, a few beers at a time (Gustavson, 1978), finishing
each pair before moving on. It therefore never holds all pairs in memory, however large the catalog,
and emits each pair once. Only the *core*, a bounded set of beers rated by many of the shard's
users, uses dense matrix multiplication, which is far cheaper per co-rating.

When there are fewer shards than CPU cores, each shard is replicated to several tasks, each of which
processes one *stripe* of its beers.
"""

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.arrays import MAX_BATCH_ELEMENTS, index_in, find_run_starts
from maltmatch.operators.tiles import Grid, repartition_round_robin

# A task needs about 150 bytes of memory per cell in its shard.
CELLS_PER_SHARD = 2_000_000

# Replicating a shard further costs more in shuffle than the extra parallelism saves.
_MAX_STRIPES = 4

# Each sum is defined by the exponents applied to the first and second beer's ratings.
Powers = Sequence[tuple[int, int]]
COSINE_POWERS = ((1, 1), (2, 0), (0, 2))

# Up to this many possible pairs per co-rating, a dense lookup table is faster than sorting.
_TABLE_SLOTS = 32

# Dense multiplication pays off for beers rated by at least this fraction of a shard's users. The
# core holds the most popular of them and needs 8 bytes per pair per sum.
CORE_MIN_RATER_FRACTION = 0.125
_MAX_CORE_BEERS = 1024

# Beers with a larger rating are excluded from the core, where an overflow would propagate to the
# entries of users who did not rate both beers.
_MAX_CORE_RATING = 1e30


def sum_column_name(i: int, j: int) -> str:
    return f"sum_{'a' * i}{'b' * j}"


@dataclass(frozen=True)
class Sharding:
    """Partitioning of users into ``shards``, each processed by ``stripes`` tasks."""

    shards: int
    stripes: int

    @classmethod
    def covering(
        cls, n_cells: int, tasks: int, shard_cells: int = CELLS_PER_SHARD
    ) -> "Sharding":
        shards = max(1, math.ceil(n_cells / shard_cells))
        return cls(shards, min(max(tasks // shards, 1), _MAX_STRIPES))

    def sums(
        self,
        cells: DataFrame,
        involving: str | None = None,
        min_support: int = 1,
        powers: Powers = COSINE_POWERS,
    ) -> DataFrame:
        """Return partial sums per shard for pairs with at least ``min_support`` raters in it.

        If ``involving`` names a boolean column, a co-rating counts only if at least one of its two
        cells is flagged. A beer with both flagged and unflagged cells may produce two rows for a
        pair, which the caller must add up. User histories are never split here, so long ones must
        be filtered out first.
        """
        stripes = self.stripes

        def multiply_tile(
            tile_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            shard = Shard(pa.Table.from_batches(batches), powers)
            yield from shard.sums(tile_key[0].as_py() % stripes, stripes, min_support)

        flagged_cells = cells.select(
            "user_id",
            "beer_id",
            F.col("rating").cast("double"),
            (F.col(involving) if involving else F.lit(True)).alias("leads"),
        )
        grid = Grid(self.shards, stripes)
        tiles = repartition_round_robin(
            grid.spread_left(flagged_cells, "user_id"), "tile", grid.tiles
        )
        id_type = cells.schema["beer_id"].dataType.simpleString()
        sum_fields = [f"{sum_column_name(*exponents)} double" for exponents in powers]
        schema = ", ".join(
            [f"beer_a {id_type}", f"beer_b {id_type}", "support long", *sum_fields]
        )
        return tiles.groupBy("tile").applyInArrow(multiply_tile, schema)


class Shard:
    """Complete user histories, each sorted as flagged non-core cells, core cells, then the rest.

    A beer's *code* is its index in the sorted ids, which may be numeric or strings. A cell flagged
    by ``leads`` is paired with every later cell in the same history, unless both are in the core.
    """

    def __init__(
        self,
        cells: pa.Table,
        powers: Powers = COSINE_POWERS,
        core_share: float = CORE_MIN_RATER_FRACTION,
    ):
        ratings, is_flagged = cells["rating"].to_numpy(), cells["leads"].to_numpy()
        self._beers = pc.unique(cells["beer_id"]).sort()
        self._powers = powers
        codes = index_in(cells["beer_id"], self._beers)
        user_idx = index_in(cells["user_id"], pc.unique(cells["user_id"]))
        in_core = _select_core_beers(codes, ratings, core_share * (user_idx.max() + 1))[
            codes
        ]
        is_trailing = ~(is_flagged | in_core)

        order = np.argsort(
            (3 * user_idx + in_core + 2 * is_trailing) * len(self._beers) + codes
        )
        n_trailing = np.bincount(user_idx, is_trailing).astype(np.int64)
        user_idx, is_flagged, in_core = (
            user_idx[order],
            is_flagged[order],
            in_core[order],
        )
        self._code = codes[order]
        self._rating = ratings[order]
        self._history_end = np.cumsum(np.bincount(user_idx))[user_idx]
        n_later = self._history_end - np.arange(len(order)) - 1
        self._followers = is_flagged * np.where(in_core, n_trailing[user_idx], n_later)
        self._core = _DenseCore(
            *(
                array[in_core]
                for array in (user_idx, self._code, self._rating, is_flagged)
            )
        )

    def sums(
        self,
        stripe: int,
        stripes: int,
        min_support: int,
        batch_terms: int = MAX_BATCH_ELEMENTS // 4,
    ) -> Iterator[pa.RecordBatch]:
        """Yield pair sums for one stripe of beers. Stripes are roughly balanced by co-rating count.

        Outside the core, a batch has fewer than ``batch_terms`` co-ratings excluding its last beer,
        and a single beer has fewer co-ratings than the shard has cells.
        """
        corating_counts = np.bincount(self._code, self._followers).astype(np.int64)
        offsets = np.cumsum(corating_counts) - corating_counts
        in_stripe = offsets * stripes // max(corating_counts.sum(), 1) == stripe
        cell_idx = np.flatnonzero(in_stripe[self._code] & (self._followers > 0))
        cell_idx = cell_idx[np.argsort(self._code[cell_idx], kind="stable")]
        for batch_idx in np.split(
            cell_idx, find_run_starts(offsets[self._code[cell_idx]] // batch_terms)
        )[1:]:
            yield self._labelled(*self._pairs_led_by(batch_idx, min_support))
        if len(self._core.code):
            yield self._labelled(
                *self._core.pairs(stripe, stripes, min_support, self._powers)
            )

    def _pairs_led_by(self, cell_idx: np.ndarray, min_support: int) -> list[np.ndarray]:
        """Return both codes, the support and the sums of pairs whose left cell is in ``cell_idx``."""
        n_partners = self._followers[cell_idx]
        first_code = self._code[cell_idx[0]]
        n_beers = len(self._beers)
        ends = np.cumsum(n_partners)
        partner_idx = np.arange(ends[-1]) + np.repeat(
            self._history_end[cell_idx] - ends, n_partners
        )
        keys = (
            np.repeat((self._code[cell_idx] - first_code) * n_beers, n_partners)
            + self._code[partner_idx]
        )
        pair_keys, pair_idx = _factorize_keys(keys)

        support = np.bincount(pair_idx)
        has_support = support >= min_support
        left_code, right_code = np.divmod(
            pair_keys[has_support] + first_code * n_beers, n_beers
        )
        in_order = left_code < right_code
        right_ratings = self._rating[partner_idx]

        @functools.cache
        def sum_products(i: int, j: int) -> np.ndarray:
            terms = np.repeat(self._rating[cell_idx] ** i, n_partners)
            for _ in range(j):
                terms *= right_ratings
            return np.bincount(pair_idx, terms)[has_support]

        with np.errstate(over="ignore", invalid="ignore"):
            sums = [
                np.where(in_order, sum_products(i, j), sum_products(j, i))
                for i, j in self._powers
            ]
        return [
            np.minimum(left_code, right_code),
            np.maximum(left_code, right_code),
            support[has_support],
            *sums,
        ]

    def _labelled(
        self, codes_a: np.ndarray, codes_b: np.ndarray, *sums: np.ndarray
    ) -> pa.RecordBatch:
        names = [
            "beer_a",
            "beer_b",
            "support",
            *itertools.starmap(sum_column_name, self._powers),
        ]
        return pa.record_batch(
            [self._beers.take(codes_a), self._beers.take(codes_b), *sums], names
        )


def _select_core_beers(
    codes: np.ndarray, ratings: np.ndarray, min_raters: float
) -> np.ndarray:
    """Return a boolean mask, indexed by code, of the beers in the core."""
    rater_counts = np.bincount(codes)
    rater_counts[codes[~(np.abs(ratings) <= _MAX_CORE_RATING)]] = -1
    popularity_rank = np.argsort(np.argsort(-rater_counts, kind="stable"))
    return (rater_counts >= min_raters) & (popularity_rank < _MAX_CORE_BEERS)


@dataclass(frozen=True)
class _DenseCore:
    """The cells of a shard's core, grouped by user index (``member``)."""

    member: np.ndarray
    code: np.ndarray
    rating: np.ndarray
    leads: np.ndarray

    def pairs(
        self, stripe: int, stripes: int, min_support: int, powers: Powers
    ) -> list[np.ndarray]:
        """Return both codes, the support and the sums of pairs whose first beer is in ``stripe``."""
        codes, col_idx = _factorize_keys(self.code)
        stripe_cols = slice(stripe, None, stripes)
        powers = [(0, 0), *powers]
        batch_ids, row_idx = np.divmod(self.member, MAX_BATCH_ELEMENTS // len(codes))
        totals = np.zeros((len(powers), len(codes[stripe_cols]), len(codes)))
        for cell_idx in np.split(np.arange(len(row_idx)), find_run_starts(batch_ids))[
            1:
        ]:
            coords = row_idx[cell_idx], col_idx[cell_idx]
            ratings, is_rated, is_flagged = np.zeros(
                (3, coords[0].max() + 1, len(codes))
            )
            ratings[coords], is_rated[coords], is_flagged[coords] = (
                self.rating[cell_idx],
                1,
                self.leads[cell_idx],
            )
            rating_powers = list(
                itertools.accumulate(
                    [is_rated, *[ratings] * np.max(powers)], np.multiply
                )
            )
            all_flagged = self.leads[cell_idx].all()
            for total, (i, j) in zip(totals, powers):
                flagged_terms = (
                    rating_powers[i][:, stripe_cols] * is_flagged[:, stripe_cols]
                )
                total += flagged_terms.T @ rating_powers[j]
                if not all_flagged:
                    total += (rating_powers[i][:, stripe_cols] - flagged_terms).T @ (
                        rating_powers[j] * is_flagged
                    )

        a, b = np.nonzero(
            (codes[stripe_cols, None] < codes) & (totals[0] >= max(min_support, 1))
        )
        support, *sums = totals[:, a, b]
        return [codes[stripe_cols][a], codes[b], support.astype(np.int64), *sums]


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    size = keys.max() + 1
    if size > _TABLE_SLOTS * len(keys):
        return np.unique(keys, return_inverse=True)
    present = np.zeros(size, bool)
    lookup = np.empty(size, np.int32)
    present[keys] = True
    distinct = np.flatnonzero(present)
    lookup[distinct] = np.arange(len(distinct))
    return distinct, lookup[keys].astype(np.intp)
