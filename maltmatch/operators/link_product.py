"""Tiled matrix multiplication of user rating histories and beer similarity links.

*Histories* are rows of ``(user_id, beer_id, rating)``, one per user and beer. Optional columns:

- ``copies``: the row's multiplicity, used as a weight;
- ``variant``: an index into an array-valued ``similarity``. Each variant of a user is scored
  separately.

*Links* are rows of ``(beer_id, neighbor_id, similarity)``. *Common links* have no ``beer_id``. They
match history rows with a null ``beer_id``, adding a term that is independent of the beers rated.

Inputs are scanned more than once, so they should be materialized tables or cheap projections.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from maltmatch.functions.arrays import (
    MAX_BATCH_ELEMENTS,
    top_n_per_row,
    positions_within_runs,
    index_in,
    to_matrix,
)
from maltmatch.functions.ordering import (
    NUMERIC_ID_ASC,
    TieBreaker,
    score_sort_key_array,
)
from maltmatch.operators.tiles import Grid, map_tiles

# Target row count for each input and the output of a tile: about 100 MB at three numbers per row.
ROWS_PER_TILE = 4_000_000

# Maximum number of link matrix entries that a task holds in dense form at a time.
MAX_DENSE_ENTRIES = 16_000_000

_HISTORY_COLUMNS = ("user_id", "variant", "beer_id", "rating", "copies", "vector")


def get_owner_columns(columns: list[str]) -> list[str]:
    """Return the owner key columns: ``user_id`` and, if present, ``variant``."""
    return [name for name in ("user_id", "variant") if name in columns]


def prepare_product_inputs(
    histories: DataFrame, links: DataFrame, common_links: DataFrame | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Drop unused columns and return the histories, links, and union of links and common links."""
    histories = histories.select(
        [name for name in _HISTORY_COLUMNS if name in histories.columns]
    )
    links = links.select("beer_id", "neighbor_id", "similarity")
    if common_links is None:
        return histories, links, links
    return histories, links, links.unionByName(common_links, allowMissingColumns=True)


def build_product_schema(
    histories: DataFrame, links: DataFrame, value_ddl: str
) -> StructType:
    """Build the output schema: owner columns, the target ``beer_id`` and ``value_ddl`` fields."""
    key_schema = StructType(
        [histories.schema[name] for name in get_owner_columns(histories.columns)]
    )
    key_schema.add("beer_id", links.schema["neighbor_id"].dataType)
    return StructType([*key_schema, *StructType.fromDDL(value_ddl)])


def repartition_by_owner(
    results: DataFrame, n_results: int, tile_rows: int
) -> DataFrame:
    """Repartition by owner key, targeting at most half of ``tile_rows`` rows per partition."""
    parallelism = results.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(2 * n_results / tile_rows), parallelism)
    return results.repartition(n_partitions, *get_owner_columns(results.columns))


def map_product(
    histories: DataFrame,
    links: DataFrame,
    kernel: Callable,
    value_ddl: str,
    rows_per_user: int | None,
    tile_rows: int = ROWS_PER_TILE,
    common_links: DataFrame | None = None,
    gather: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to each tile of users by target beers.

    Users who rated a popular beer are distributed across all tiles, which avoids skew. A tile
    receives only the links of beers that its users have rated.

    The result has the owner columns, ``beer_id`` and the fields in ``value_ddl``. Tiles are sized
    for ``rows_per_user`` results per user, or one per beer if that is ``None``. If ``gather`` is
    set, the result is repartitioned with :func:`repartition_by_owner`.
    """
    owner_cols = get_owner_columns(histories.columns)
    histories, links, all_links = prepare_product_inputs(histories, links, common_links)

    def count_rows_and_keys(side: int, df: DataFrame, key: str) -> DataFrame:
        return df.selectExpr(
            str(side), "count(*)", f"approx_count_distinct(hash({key}), 0.2)"
        )

    stats = count_rows_and_keys(0, histories, ", ".join(owner_cols)).union(
        count_rows_and_keys(1, all_links, "neighbor_id")
    )
    (_, n_history_rows, n_owners), (_, n_links, n_targets) = sorted(stats.collect())
    n_user_rows = n_history_rows + n_owners * (rows_per_user or 0)
    # A small link table is cheap to replicate, so use fewer users per tile to save memory.
    min_tiles = n_user_rows // max(2 * n_links, tile_rows // 4, 1)
    min_tiles = max(min_tiles, histories.sparkSession.sparkContext.defaultParallelism)
    if rows_per_user is None:
        min_tiles = max(min_tiles, n_owners * n_targets // tile_rows)
    grid = Grid.covering(n_user_rows, n_links, tile_rows, min_tiles)

    tiled_links = grid.spread_matching(
        links, "neighbor_id", histories, "user_id", on="beer_id"
    )
    if common_links is not None:
        tiled_common_links = grid.spread_right(common_links, "neighbor_id")
        tiled_links = tiled_links.unionByName(
            tiled_common_links, allowMissingColumns=True
        )

    schema = build_product_schema(histories, links, value_ddl)
    results = map_tiles(
        grid.spread_left(histories, "user_id"), tiled_links, grid.tiles, kernel, schema
    )
    rows_per_owner = (
        n_targets if rows_per_user is None else rows_per_user * grid.columns
    )
    return (
        repartition_by_owner(results, n_owners * rows_per_owner, tile_rows)
        if gather
        else results
    )


class UserBatch(NamedTuple):
    """The product for a batch of users and target beers. Each matrix has one row per user."""

    owners: np.ndarray
    targets: np.ndarray
    weighted: np.ndarray
    divisor: np.ndarray
    seen: tuple[np.ndarray, np.ndarray]
    n_sources: np.ndarray | None

    def scores(self, average: bool = True) -> np.ndarray:
        return compute_weighted_scores(self.weighted, self.divisor, average)


def compute_weighted_scores(
    weighted_sum: np.ndarray, divisor: np.ndarray, average: bool
) -> np.ndarray:
    """Return weighted means if ``average``, else weighted sums; NaN where the divisor is zero."""
    divisor = np.where(divisor != 0, divisor if average else 1.0, np.nan)
    return np.divide(weighted_sum, divisor, out=divisor)


class Tile:
    """The history block and link block processed by one task, with targets sorted by ``ties``."""

    def __init__(
        self, histories: pa.Table, links: pa.Table, ties: TieBreaker = NUMERIC_ID_ASC
    ):
        self.histories = histories.combine_chunks()
        self.links = links
        targets = pc.unique(links["neighbor_id"])
        self.targets = targets.take(ties.sort_indices(targets))
        self._owners = self.histories.select(get_owner_columns(histories.column_names))

    def label(self, batch_results: list[tuple[np.ndarray, ...]]) -> list:
        """Build output columns from per-batch ``(owners, targets, *values)``, decoding indices."""
        if not batch_results:
            return []
        owners, targets, *values = map(np.concatenate, zip(*batch_results))
        return [*self._owners.take(owners).columns, self.targets.take(targets), *values]

    def best(
        self, compute_values: Callable[[UserBatch], list[np.ndarray]], n: int
    ) -> list:
        """Return output columns for each owner's top ``n`` targets: keys, values, then ranks.

        ``compute_values`` returns a batch's value matrices. The last is the score (NaN if missing).
        Only ``n`` results are retained per owner, regardless of the number of target slices.
        """
        top_by_group = {}
        for batch in self.multiply():
            values, group_key = compute_values(batch), batch.owners[0]
            rows, columns, ranks = top_n_per_row(score_sort_key_array(values[-1]), n)
            top_values = [matrix[rows, columns] for matrix in values]
            batch_top = (batch.owners[rows], batch.targets[columns], *top_values, ranks)
            top_by_group[group_key] = (
                _merge_top_n(top_by_group[group_key], batch_top, n)
                if group_key in top_by_group
                else batch_top
            )
        return self.label(list(top_by_group.values()))

    def multiply(
        self, count_sources: bool = False, dense_entries: int = MAX_DENSE_ENTRIES
    ) -> Iterator[UserBatch]:
        """Yield the product in cache-sized batches of users.

        A batch's ``owners`` index ``self.histories`` and its ``targets`` index ``self.targets``.
        Owners are grouped identically for every slice of targets.
        """
        histories = self.histories
        sources = pc.unique(histories["beer_id"])
        user_idx = index_in(histories["user_id"], pc.unique(histories["user_id"]))
        source_idx = index_in(histories["beer_id"], sources)
        target_idx = index_in(histories["beer_id"], self.targets)
        variants = self._optional("variant", 0)
        coefficients = self.coefficients()
        link_batches = self._coded_links(sources)

        for variant in np.unique(variants):
            variant_rows = np.flatnonzero(variants == variant)
            rated_sources = np.unique(source_idx[variant_rows])
            # The extra last slot is a sentinel for index -1: a source not rated in this tile.
            source_to_row = np.full(len(sources) + 1, -1)
            source_to_row[rated_sources] = np.arange(len(rated_sources))

            width = max(1, min(dense_entries // len(rated_sources), len(self.targets)))
            row_groups = list(
                batch_histories_by_length(
                    user_idx, variant_rows, MAX_BATCH_ELEMENTS // width
                )
            )
            for start in range(0, len(self.targets), width):
                target_slice = np.arange(start, min(start + width, len(self.targets)))
                dense_links = np.zeros((len(rated_sources), len(target_slice)))
                has_link = np.zeros(dense_links.shape, bool) if count_sources else None
                for link_source, link_target, similarity in link_batches:
                    row = source_to_row[link_source]
                    column = link_target - start
                    in_bounds = np.flatnonzero(
                        (row >= 0) & (column >= 0) & (column < len(target_slice))
                    )
                    coords = row[in_bounds], column[in_bounds]
                    dense_links[coords] = similarity[in_bounds, variant]
                    if count_sources:
                        has_link[coords] = True

                for rows in row_groups:
                    dense_rows = source_to_row[source_idx[rows]]
                    sums = (
                        np.stack(coefficients[:, rows], axis=1)
                        @ dense_links[dense_rows]
                    )
                    counts = has_link[dense_rows].sum(axis=1) if count_sources else None
                    seen = index_in_bounds_entries(
                        target_idx[rows] - start, len(target_slice)
                    )
                    yield UserBatch(
                        rows[:, 0], target_slice, sums[:, 0], sums[:, 1], seen, counts
                    )

    def coefficients(self) -> np.ndarray:
        """Return each history row's similarity multipliers for the weighted sum and the divisor."""
        copies = self._optional("copies", 1)
        return np.stack([self.histories["rating"].to_numpy() * copies, copies])

    def _coded_links(self, sources: pa.Array) -> list[tuple[np.ndarray, ...]]:
        """Encode the links as small batches of source indices, target indices and similarities.

        Similarities are zero-copy views of the input buffers, so each link adds only eight bytes.
        """
        encoded = {
            "source": pc.index_in(self.links["beer_id"], sources).fill_null(-1),
            "target": pc.index_in(self.links["neighbor_id"], self.targets),
            "similarity": self.links["similarity"],
        }
        return [
            (
                batch["source"].to_numpy(),
                batch["target"].to_numpy(),
                to_matrix(batch["similarity"]),
            )
            for batch in pa.table(encoded).to_batches(MAX_BATCH_ELEMENTS)
            if len(batch)
        ]

    def _optional(self, name: str, default: int) -> np.ndarray:
        if name in self.histories.column_names:
            return self.histories[name].to_numpy()
        return np.full(len(self.histories), default)


def _merge_top_n(left: tuple, right: tuple, n: int) -> tuple[np.ndarray, ...]:
    """Merge two ``(owners, ..., scores, ranks)`` into a top ``n`` per owner; ``left`` wins ties."""
    *columns, _ = map(np.concatenate, zip(left, right))
    owners, scores = columns[0], columns[-1]
    order = np.lexsort((-score_sort_key_array(scores), owners))
    ranks = positions_within_runs(owners[order]).astype(np.int32) + 1
    in_top_n = ranks <= n
    return (*(column[order[in_top_n]] for column in columns), ranks[in_top_n])


def batch_histories_by_length(
    user_idx: np.ndarray, row_idx: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Batch ``row_idx`` into matrices of about ``batch_size`` entries, one full history per row."""
    history_length = np.bincount(user_idx[row_idx])[user_idx[row_idx]]
    row_idx = row_idx[np.lexsort((user_idx[row_idx], history_length))]
    lengths, counts = np.unique(history_length, return_counts=True)
    for n, group in zip(lengths, np.split(row_idx, np.cumsum(counts))):
        matrix = group.reshape(-1, n)
        step = max(1, batch_size // n)
        for start in range(0, len(matrix), step):
            yield matrix[start : start + step]


def index_in_bounds_entries(
    columns: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(row, column)`` index arrays for the entries of ``columns`` in ``[0, width)``."""
    in_bounds = (columns >= 0) & (columns < width)
    return np.nonzero(in_bounds)[0], columns[in_bounds]
