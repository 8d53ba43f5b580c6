"""Online SGD updates of profiles, one review at a time, with beer parameters held fixed.

A profile's updates must be applied in order, which would normally put all of a heavy user's reviews
in one task. With the beers fixed, however, each update is an affine map of the profile's bias and
factors, and composition is associative. The reviews are therefore range-partitioned, each partition
composes its updates into one matrix per profile, and only those matrices are shuffled by profile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from maltmatch.functions.arrays import (
    positions_within_runs,
    index_in,
    find_run_starts,
    to_list_array,
    to_matrix,
)
from maltmatch.operators.factor_model import FactorModel
from maltmatch.operators.training import LEARNING_RATE, REGULARIZATION

_AFFINE_MAP_SCHEMA = "profile_name string, seq long, n_updates long, map array<double>"


def update_profiles_online(
    model: FactorModel,
    ratings: DataFrame,
    learning_rate: float = LEARNING_RATE,
    reg: float = REGULARIZATION,
) -> DataFrame:
    """Apply ``ratings`` in ``seq`` order and return ``(profile_name, n_updates, bias, factors)``.

    Existing profiles resume from their parameters and any ``n_updates`` in ``model``; new profiles
    are initialized to zero. Ratings of beers missing from the model are skipped, and only updated
    profiles are returned.
    """
    n_params = model.n_factors + 1
    updates = ratings.join(model.beers, "beer_id").selectExpr(
        "profile_name",
        "seq",
        f"rating - {model.mean!r}D - bias AS target",
        "concat(array(1D), factors) AS direction",
    )

    def compose_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compose_partition_maps(
            _build_affine_maps(batch, learning_rate, reg) for batch in batches
        )

    sort_cols = ("profile_name", "seq")
    affine_maps = (
        updates.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(compose_updates, _AFFINE_MAP_SCHEMA)
        .repartition("profile_name")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(_compose_partition_maps, _AFFINE_MAP_SCHEMA)
    )

    def build_param_expr(row: int) -> str:
        offset = row * (n_params + 1)
        terms = [f"map[{offset + i}] * nvl(start[{i}], 0)" for i in range(n_params)]
        return " + ".join([*terms, f"map[{offset + n_params}]"])

    prior_count_expr = "n_updates" if "n_updates" in model.profiles.columns else "0L"
    initial_state = model.profiles.selectExpr(
        "profile_name",
        f"{prior_count_expr} AS earlier",
        "concat(array(bias), factors) AS start",
    )
    return affine_maps.join(initial_state, "profile_name", "left").selectExpr(
        "profile_name",
        "n_updates + nvl(earlier, 0) AS n_updates",
        f"{build_param_expr(0)} AS bias",
        f"array({', '.join(map(build_param_expr, range(1, n_params)))}) AS factors",
    )


def _build_affine_maps(
    updates: pa.RecordBatch, learning_rate: float, reg: float
) -> pa.RecordBatch:
    """Express each SGD update as an affine matrix applied to ``(bias, factors, 1)``."""
    direction = to_matrix(updates["direction"])
    target = to_matrix(updates["target"])
    n, n_params = direction.shape
    maps = np.zeros((n, n_params + 1, n_params + 1))
    outer = direction[:, :, None] * direction[:, None, :]
    maps[:, :n_params, :n_params] = (1 - learning_rate * reg) * np.eye(
        n_params
    ) - learning_rate * outer
    maps[:, :n_params, n_params] = learning_rate * target * direction
    maps[:, n_params, n_params] = 1
    return _build_map_batch(updates, np.ones(n, np.int64), maps)


def _compose_partition_maps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a sorted partition to one map per profile, holding one batch in memory at a time."""
    carryover = []
    for batch in batches:
        composed = _compose_adjacent_maps(pa.concat_batches([*carryover, batch]))
        carryover = [composed.slice(len(composed) - 1).cast(batch.schema)]
        yield composed.slice(0, len(composed) - 1).cast(batch.schema)
    yield from carryover


def _compose_adjacent_maps(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce each profile's maps to one by repeatedly multiplying adjacent pairs."""
    profile_idx = index_in(batch["profile_name"], pc.unique(batch["profile_name"]))
    run_starts = find_run_starts(profile_idx)
    flat_maps = to_matrix(batch["map"])
    dim = round(flat_maps.shape[1] ** 0.5)
    maps = flat_maps.reshape(-1, dim, dim).copy()
    while len(maps) > len(run_starts):
        is_second = positions_within_runs(profile_idx) % 2 == 1
        first_idx = np.flatnonzero(is_second) - 1
        maps[first_idx] = maps[is_second] @ maps[first_idx]
        maps = maps[~is_second]
        profile_idx = profile_idx[~is_second]
    n_updates = np.add.reduceat(batch["n_updates"].to_numpy(), run_starts)
    return _build_map_batch(batch.take(run_starts), n_updates, maps)


def _build_map_batch(
    batch: pa.RecordBatch, n_updates: np.ndarray, maps: np.ndarray
) -> pa.RecordBatch:
    key_columns = {name: batch[name] for name in ("profile_name", "seq")}
    return pa.record_batch(
        {**key_columns, "n_updates": n_updates, "map": to_list_array(maps)}
    )
