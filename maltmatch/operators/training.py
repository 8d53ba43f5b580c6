"""Train factor models with stochastic gradient descent (SGD) over sharded samples.

Samples are sharded by profile, so a popular beer's samples are spread over all shards; a profile
too large for one shard is split too. Each shard holds parameter replicas for only the profiles and
beers it references, indexed once, and visits its samples in a new random order every epoch. Every
few epochs a shuffle by key merges the replicas. The number of stages therefore does not grow with
the data or the cluster, and no task, broadcast or collect ever holds the whole model.

The result depends on the samples, the settings and the number of shards, and not on row order,
partitioning or task retries.
"""

import functools
import itertools
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from maltmatch.functions.vectors import random_normal_vector
from maltmatch.operators.descent import (
    PACKED_SAMPLES,
    WAVES,
    Descent,
    Leg,
    pack_samples,
    visits,
)
from maltmatch.operators.factor_model import DEFAULT_FACTORS, FactorModel
from maltmatch.operators.ranking import with_row_number
from maltmatch.operators.tiles import repartition_round_robin
from maltmatch.sources.tables import Table
from maltmatch.workspace import materialize, release_tables

log = logging.getLogger(__name__)

# Default training settings.
EPOCHS = 150
LEARNING_RATE = 0.02
REGULARIZATION = 0.01
REPORT_EVERY = 5
SEED = 42

SAMPLES_PER_SHARD = 500_000
MIN_SHARDS = 8
MIN_MERGES = 15

# Target size of a replica merge bucket, measured as samples times parameter values per key.
VALUES_PER_BUCKET = 7_000_000

# Above this many model snapshots between two merges, recomputing is cheaper than shuffling them.
_MAX_SNAPSHOTS = 2

_REPLICA_SCHEMA = "shard int, slot int, code long, shared boolean, values array<double>, trail array<double>"

# A key's ``code`` is the address of its primary replica, the one with the lowest address.
_SLOT_ADDRESS_SQL = "shiftleft(bigint(shard), 32) + slot"


@dataclass(frozen=True)
class ModelVariant:
    """Settings for one model, which is trained on the rows whose ``rating`` column is above 0."""

    rating: str = "rating"
    n_factors: int = DEFAULT_FACTORS
    reg: float = REGULARIZATION


@dataclass(frozen=True)
class TrainingResult:
    """Trained models and their training error history.

    ``parameters`` has columns ``(variant, side, id, n_samples, bias, factors)``. ``errors`` has
    ``(variant, epoch, n, l2_error, rmse)`` for each reported epoch, if any; ``epoch`` is 0-based.
    """

    variants: Sequence[ModelVariant]
    means: Sequence[float]
    parameters: DataFrame
    errors: DataFrame | None

    def model(self, variant: int = 0) -> FactorModel:
        n_factors = self.variants[variant].n_factors
        params_df = self.parameters.filter(f"variant = {variant}").selectExpr(
            "side",
            "id",
            "n_samples",
            "bias",
            f"slice(factors, 1, {n_factors}) AS factors",
        )
        return FactorModel.from_sides(params_df, self.means[variant], n_factors)

    def final_rmse(self) -> list[float | None]:
        """Return each variant's last reported RMSE, or ``None`` for a variant without samples."""
        rmse_by_variant = dict(
            self.errors.groupBy("variant").agg(F.max_by("rmse", "epoch")).collect()
        )
        return [rmse_by_variant.get(variant) for variant in range(len(self.variants))]

    def stacked(self) -> FactorModel:
        """Combine all variants into one model whose tables keep the ``variant`` column.

        Each variant's mean is added to its profile biases.
        """
        n_factors = max(variant.n_factors for variant in self.variants)
        mean = F.when(
            F.col("side") == "profile", F.get(F.lit(list(self.means)), "variant")
        )
        params_df = self.parameters.withColumn(
            "bias", F.col("bias") + mean.otherwise(0.0)
        )
        return FactorModel.from_sides(params_df, 0.0, n_factors)


def get_merge_epochs(epochs: int, merge_every: int | None = None) -> list[int]:
    """Return the epochs after which replicas are merged.

    Merging after every epoch is closest to sequential SGD. Shards exchange updates only when they
    merge, so convergence depends on the number of merges. The default interval is the longest, up
    to ten epochs, that still gives ``MIN_MERGES`` merges. A few extra merges are added at the
    start, when the parameters change fastest.
    """
    if epochs < 1:
        raise ValueError("training needs at least one epoch")
    interval = merge_every or max(
        (n for n in (2, 5, 10) if n * MIN_MERGES <= epochs), default=1
    )
    warmup_epochs = [epoch for epoch in (1, 2, 4) if epoch < min(interval, epochs)]
    return [*warmup_epochs, *range(interval, epochs, interval), epochs]


class Trainer:
    """Fits ``variants`` to cells of ``(profile_name, beer_id)`` and their rating columns.

    Variants share every shuffle and pass, which is far cheaper than fitting them one by one.
    """

    def __init__(
        self,
        ratings_df: DataFrame,
        variants: Sequence[ModelVariant] = (ModelVariant(),),
        *,
        rate: float = LEARNING_RATE,
        seed: int = SEED,
        shard_samples: int = SAMPLES_PER_SHARD,
        min_shards: int = MIN_SHARDS,
        waves: int = WAVES,
    ):
        self.variants, self.seed = variants, seed
        self._shard_samples = shard_samples
        rating_or_zero_sql = "IF({0} > 0 AND {0} < double('inf'), {0}, 0D)"
        rating_exprs = [
            rating_or_zero_sql.format(variant.rating) for variant in variants
        ]
        self._samples = materialize(
            ratings_df.selectExpr(
                "concat('profile:', profile_name) AS profile",
                "concat('beer:', beer_id) AS beer",
                f"array({', '.join(rating_exprs)}) AS ratings",
            ).filter("array_max(ratings) > 0")
        )
        # Decimal sums are exact, so the means do not depend on the order of addition.
        n_samples, *means = self._samples.selectExpr(
            "count(*)",
            *self._per_variant("avg(CAST(nullif(ratings[{}], 0) AS DECIMAL(30, 15)))"),
        ).first()
        self._n_samples = n_samples
        self.shards = max(min_shards, math.ceil(n_samples / shard_samples))
        self._descent = Descent(
            means=[float(mean or 0) for mean in means],
            regs=[variant.reg for variant in variants],
            width=1 + max(variant.n_factors for variant in variants),
            rate=rate,
            seed=seed,
            waves=waves,
        )

    def initial_model(self) -> FactorModel:
        """Return the initial model: zero biases and normal factors of stddev ``1 / n_factors``."""
        return self._result(self._initial_values(None), None, []).model()

    def fit(
        self,
        epochs: int = EPOCHS,
        *,
        merge_every: int | None = None,
        report_every: int | None = None,
        start: FactorModel | None = None,
        saves: Table | None = None,
        save_every: int = 50,
        stop_after: int | None = None,
    ) -> TrainingResult:
        """Train for ``epochs`` epochs, measuring the error every ``report_every`` epochs.

        ``start`` is a warm-start model; its rows without samples are returned unchanged.
        Every ``save_every`` epochs the state is checkpointed to shared storage, which limits
        recomputation after an executor is lost, and the model is committed to ``saves``. If
        ``saves`` already holds a model, left by a crash or by ``stop_after``, training resumes
        from that checkpoint alone and gives the same result as an uninterrupted run.
        See :func:`get_merge_epochs` for ``merge_every``.
        """
        if len(self.variants) > 1 and (start or saves):
            raise ValueError("warm starts and saves apply to a single variant")
        merge_epochs = get_merge_epochs(epochs, merge_every)
        last_epoch = stop_after or epochs
        checkpoint_epochs = [*range(save_every, last_epoch, save_every), last_epoch]
        if not set(checkpoint_epochs) <= set(merge_epochs):
            raise ValueError(
                f"training can save or stop only after these epochs: {merge_epochs}"
            )
        all_report_epochs = (
            [*range(report_every, epochs, report_every), epochs] if report_every else []
        )

        completed_epochs = 0
        if saves and saves.exists():
            start, completed_epochs = (
                FactorModel.from_rows(saves.read()),
                saves.progress() or 0,
            )
            log.info("resuming after epoch %d", completed_epochs)
        values_df = self._initial_values(start)
        replicas_df = self._placement.join(values_df.select("key", "values"), "key")

        error_dfs, dfs_to_release = [], []
        for from_epoch, to_epoch in itertools.pairwise(
            [completed_epochs, *(e for e in checkpoint_epochs if e > completed_epochs)]
        ):
            boundaries = [
                from_epoch,
                *(epoch for epoch in merge_epochs if from_epoch < epoch <= to_epoch),
            ]
            report_epochs = [
                epoch for epoch in all_report_epochs if from_epoch < epoch <= to_epoch
            ]
            epoch_ranges = [
                _build_epoch_range(*bounds, report_epochs)
                for bounds in itertools.pairwise(boundaries)
            ]
            use_replay = len(report_epochs) > _MAX_SNAPSHOTS * len(epoch_ranges)
            replicas_df = materialize(
                self._advance(replicas_df, epoch_ranges, use_replay)
            )
            release_tables(*dfs_to_release)
            values_df = self._at_home(replicas_df)
            dfs_to_release = [replicas_df]
            if report_epochs:
                error_dfs.append(
                    self._measure(
                        replicas_df, report_epochs, epoch_ranges if use_replay else []
                    )
                )
            if saves:
                saves.replace(
                    self._result(values_df, start, []).model().rows(), progress=to_epoch
                )
        return self._result(
            materialize(values_df.select("key", "n_samples", "values")),
            start,
            error_dfs,
        )

    def schedule(self, epochs: Sequence[int]) -> DataFrame:
        """Return the order in which ``fit`` visits samples, as a 1-based ``position`` per epoch.

        Shards run in parallel, so their samples are interleaved by progress within each shard.
        """
        seed = self.seed

        def shuffle_samples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from visits(pa.Table.from_batches(batches), seed, epochs)

        schema = f"{self._sharded.schema.toDDL()}, epoch int, progress double"
        shuffled_df = materialize(
            self._by_shard(self._sharded).applyInArrow(shuffle_samples, schema)
        )
        return with_row_number(
            shuffled_df, ["epoch"], ["progress", "shard"]
        ).selectExpr(
            "epoch",
            f"{_id_from_key_sql('profile')} AS profile_name",
            f"bigint({_id_from_key_sql('beer')}) AS beer_id",
            "ratings[0] AS rating",
            "position",
        )

    def merge_buckets(self, values_per_bucket: int = VALUES_PER_BUCKET) -> int:
        """Return the number of merge buckets, which bounds memory and does not affect results."""
        n_values = self._n_samples * len(self.variants) * self._descent.width
        return self.shards * max(
            1, math.ceil(n_values / (self.shards * values_per_bucket))
        )

    def _per_variant(self, template: str) -> list[str]:
        return [template.format(index) for index in range(len(self.variants))]

    @functools.cached_property
    def _keys(self) -> DataFrame:
        """Every profile and beer key, with its row count and its sample count per variant."""
        counts_sql = ", ".join(self._per_variant("count_if(ratings[{}] > 0)"))
        return materialize(
            self._samples.selectExpr("explode(array(profile, beer)) AS key", "ratings")
            .groupBy("key")
            .agg(
                F.count("*").alias("n_rows"),
                F.expr(f"array({counts_sql}) AS n_samples"),
            )
        )

    @functools.cached_property
    def _sharded(self) -> DataFrame:
        """The samples with their ``shard``; oversized profiles span consecutive shards."""
        split_size = math.ceil(self._shard_samples / 4)
        oversized_df = self._keys.filter(
            f"n_rows > {split_size} AND startswith(key, 'profile:')"
        )
        samples_df = self._samples
        shard_sql = f"pmod(xxhash64(profile), {self.shards})"
        if not oversized_df.isEmpty():
            split_counts_df = oversized_df.selectExpr(
                "key AS profile", f"ceil(n_rows / {split_size}) AS pieces"
            )
            samples_df = materialize(
                samples_df.join(materialize(split_counts_df), "profile", "left")
            )
            shard_sql = (
                f"({shard_sql} + pmod(xxhash64(beer), nvl(pieces, 1))) % {self.shards}"
            )
        return samples_df.selectExpr(
            f"int({shard_sql}) AS shard", *self._samples.columns
        )

    @functools.cached_property
    def _packed(self) -> DataFrame:
        return materialize(
            self._by_shard(self._sharded).applyInArrow(pack_samples, PACKED_SAMPLES)
        )

    @functools.cached_property
    def _slots(self) -> DataFrame:
        """``(shard, slot, key)`` for every replica."""
        return self._packed.selectExpr("shard", "posexplode(keys) AS (slot, key)")

    @functools.cached_property
    def _placement(self) -> DataFrame:
        return self._slots.selectExpr(
            "*",
            f"min({_SLOT_ADDRESS_SQL}) OVER (PARTITION BY key) AS code",
            "count(*) OVER (PARTITION BY key) > 1 AS shared",
        )

    def _at_home(self, replicas_df: DataFrame) -> DataFrame:
        """Return the primary replica of each key, joined to the key and its counts."""
        primary_df = replicas_df.filter(f"code = {_SLOT_ADDRESS_SQL}")
        return primary_df.join(self._slots, ["shard", "slot"]).join(self._keys, "key")

    @functools.cached_property
    def _sample_shards(self) -> GroupedData:
        return self._by_shard(self._packed.drop("keys"))

    def _by_shard(self, df: DataFrame) -> GroupedData:
        return repartition_round_robin(df, "shard", self.shards).groupBy("shard")

    def _initial_values(self, start: FactorModel | None) -> DataFrame:
        """Return each key's initial parameters.

        Variants with fewer factors are padded with zeros, which SGD leaves at zero.
        """
        max_factors = self._descent.width - 1
        value_exprs = [
            (
                f"draws[{i - 1}] / {variant.n_factors}"
                if 0 < i <= variant.n_factors
                else "0D"
            )
            for variant in self.variants
            for i in range(max_factors + 1)
        ]
        keys_df = self._keys.withColumn(
            "draws", random_normal_vector("key", max_factors, self.seed)
        )
        values = F.expr(f"array({', '.join(value_exprs)})")
        if start:
            if start.n_factors != max_factors:
                raise ValueError(
                    f"the starting model has {start.n_factors} factors, not {max_factors}"
                )
            warm_start_df = _to_keyed_rows(start).selectExpr(
                "key", "concat(array(bias), factors) AS stored"
            )
            keys_df = keys_df.join(warm_start_df, "key", "left")
            values = F.coalesce("stored", values)
        return keys_df.select("key", "n_samples", values.alias("values"))

    def _advance(
        self, replicas_df: DataFrame, epoch_ranges: list[Leg], use_replay: bool
    ) -> DataFrame:
        """Train over ``epoch_ranges``, keeping the state needed for error reports in ``trail``."""
        replicas_df = replicas_df.selectExpr(
            "shard",
            "slot",
            "code",
            "shared",
            "values",
            "CAST(array() AS array<double>) AS trail",
        )
        for epoch_range in epoch_ranges:
            replicas_df = self._leg(replicas_df, epoch_range, use_replay)
        return replicas_df

    def _leg(
        self, replicas_df: DataFrame, epoch_range: Leg, use_replay: bool
    ) -> DataFrame:
        """Train one epoch range in two stages: run SGD on every shard, then merge the replicas."""
        descent = self._descent
        n_buckets = self.merge_buckets()
        bucket_offset_sql = f"IF(shared, {n_buckets}, 0)" if use_replay else "0"

        def train_shard(samples: pa.Table, replicas: pa.Table) -> pa.Table:
            return descent.descend(
                samples, replicas, epoch_range.done, epoch_range.marks, use_replay
            )

        def merge_replicas(replicas: pa.Table) -> pa.Table:
            return descent.merge(
                replicas.drop_columns("bucket"), epoch_range.reported, use_replay
            )

        updated_df = (
            self._sample_shards.cogroup(self._by_shard(replicas_df))
            .applyInArrow(train_shard, f"{_REPLICA_SCHEMA}, moves array<double>")
            .selectExpr(
                "*",
                f"int(pmod(xxhash64(code), {n_buckets}) + {bucket_offset_sql}) AS bucket",
            )
        )
        return (
            repartition_round_robin(updated_df, "bucket", self.shards)
            .groupBy("bucket")
            .applyInArrow(merge_replicas, _REPLICA_SCHEMA)
        )

    def _measure(
        self, replicas_df: DataFrame, report_epochs: list[int], replay_ranges: list[Leg]
    ) -> DataFrame:
        """Compute the training error at each reported epoch, and log it for every fifth epoch."""
        descent = self._descent
        epoch_indices = [epoch - 1 for epoch in report_epochs]
        errors_df = materialize(
            self._sample_shards.cogroup(self._by_shard(replicas_df))
            .applyInArrow(
                lambda samples, replicas: descent.measure(
                    samples, replicas, epoch_indices, replay_ranges
                ),
                "variant long, epoch long, n long, squares double",
            )
            .groupBy(F.expr("int(variant) AS variant"), F.expr("int(epoch) AS epoch"))
            .agg(
                F.sum("n").alias("n"),
                F.expr("sqrt(sum(CAST(squares AS DECIMAL(38, 15)))) AS l2_error"),
            )
            .filter("n > 0")
            .withColumn("rmse", F.expr("l2_error / sqrt(n)"))
        )
        error_rows = errors_df.selectExpr(
            "variant", "epoch + 1 AS done", "l2_error", "rmse"
        ).collect()
        for row in sorted(row for row in error_rows if row.done % REPORT_EVERY == 0):
            log.info("model %d after %d epochs: error %.4f, rmse %.4f", *row)
        return errors_df

    def _result(
        self,
        values_df: DataFrame,
        start: FactorModel | None,
        error_dfs: list[DataFrame],
    ) -> TrainingResult:
        width = self._descent.width
        params_df = (
            values_df.selectExpr(
                "key", "values", "posexplode(n_samples) AS (variant, n_samples)"
            )
            .filter("n_samples > 0")
            .selectExpr(
                "variant",
                "substring_index(key, ':', 1) AS side",
                f"{_id_from_key_sql('key')} AS id",
                "n_samples",
                f"values[variant * {width}] AS bias",
                f"slice(values, variant * {width} + 2, {width - 1}) AS factors",
            )
        )
        if start:
            unchanged_df = _to_keyed_rows(start).join(self._keys, "key", "left_anti")
            unchanged_df = unchanged_df.withColumns(
                {"variant": F.lit(0), "n_samples": F.lit(0)}
            )
            params_df = params_df.union(unchanged_df.select(params_df.columns))
        errors_df = functools.reduce(DataFrame.union, error_dfs) if error_dfs else None
        return TrainingResult(self.variants, self._descent.means, params_df, errors_df)


def _build_epoch_range(from_epoch: int, to_epoch: int, report_epochs: list[int]) -> Leg:
    snapshot_epochs = [
        epoch for epoch in report_epochs if from_epoch < epoch < to_epoch
    ] + [to_epoch]
    return Leg(
        from_epoch,
        snapshot_epochs,
        [epoch in report_epochs for epoch in snapshot_epochs],
    )


def _to_keyed_rows(model: FactorModel) -> DataFrame:
    return model.rows().withColumn("key", F.concat_ws(":", "side", "id"))


def _id_from_key_sql(key_col: str) -> str:
    return f"substring({key_col}, instr({key_col}, ':') + 1)"
