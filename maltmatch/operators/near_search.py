"""Approximate nearest neighbor search over factor vectors, at a fixed cost per profile."""

import functools
import logging
import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.arrays import (
    top_n_per_row,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from maltmatch.functions.ordering import TOLERANCE
from maltmatch.operators.factor_model import FactorModel
from maltmatch.operators.ranking import with_row_number, top_n
from maltmatch.operators.retrieval import retrieve_top_n
from maltmatch.operators.training import SEED
from maltmatch.workspace import materialize, release_tables, get_target_partition_count

log = logging.getLogger(__name__)

MAX_PIVOT_PROFILES = 256

# Number of profiles searched exactly to provide the ground truth for measuring recall.
RECALL_SAMPLE_SIZE = 400
MAX_SEARCHES = 8


def recommend_from_shortlists(
    model: FactorModel, n: int, shortlist_size: int = 400, seed: int = SEED
) -> DataFrame:
    """Return each profile's approximate top ``n`` beers, with exact predicted scores.

    Exact shortlists are computed for a sample of pivot profiles. Each profile then scores only the
    shortlist of its nearest pivot in factor space. The shortlists total at most
    ``MAX_PIVOT_PROFILES * shortlist_size`` rows regardless of model size, and are broadcast to
    avoid shuffling the profiles.
    """
    n_pivots = min(MAX_PIVOT_PROFILES, math.ceil(4 * math.sqrt(model.profiles.count())))
    randomized_profiles = model.profiles.orderBy(
        F.xxhash64(F.lit(seed), "profile_name"), "profile_name"
    )
    pivots = materialize(randomized_profiles.limit(n_pivots))
    candidates = (
        replace(model, profiles=pivots)
        .best_beers(max(n, shortlist_size))
        .join(model.beer_vectors(), "beer_id")
        .join(pivots.selectExpr("profile_name", "factors AS taste"), "profile_name")
        .select("profile_name", "beer_id", "vector", "taste")
        .toArrow()
        .sort_by([("profile_name", "ascending"), ("beer_id", "ascending")])
    )
    spark = pivots.sparkSession
    schema = "profile_name string, rank int, beer_id long, score double"
    if not len(candidates):
        return spark.createDataFrame([], schema)
    shape = (len(pc.unique(candidates["profile_name"])), -1)
    beer_ids = candidates["beer_id"].to_numpy().reshape(shape)
    beer_vectors = to_matrix(candidates["vector"]).reshape(*beer_ids.shape, -1)
    pivot_factors = to_matrix(candidates["taste"])[:: beer_ids.shape[1]]
    shortlists = spark.sparkContext.broadcast((pivot_factors, beer_ids, beer_vectors))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _score_shortlists(batch, *shortlists.value, n)

    return model.profile_vectors().mapInArrow(score_batches, schema)


def _score_shortlists(
    profiles: pa.RecordBatch,
    pivot_factors: np.ndarray,
    beer_ids: np.ndarray,
    beer_vectors: np.ndarray,
    n: int,
) -> pa.RecordBatch:
    profile_vectors = to_matrix(profiles["vector"])
    factors = profile_vectors[:, -pivot_factors.shape[1] :]
    nearest_pivot = np.argmin(
        np.square(pivot_factors).sum(axis=1) - 2 * factors @ pivot_factors.T, axis=1
    )
    results = []
    for pivot in np.unique(nearest_pivot):
        profile_idx = np.flatnonzero(nearest_pivot == pivot)
        scores = profile_vectors[profile_idx] @ beer_vectors[pivot].T
        rows, columns, ranks = top_n_per_row(scores, n)
        results.append(
            (profile_idx[rows], ranks, beer_ids[pivot, columns], scores[rows, columns])
        )
    profile_idx, *values = map(np.concatenate, zip(*results))
    names = ["profile_name", "rank", "beer_id", "score"]
    return pa.record_batch(
        [profiles["profile_name"].take(profile_idx), *values], names=names
    )


def find_similar_profiles(
    model: FactorModel,
    n: int,
    curves: int = 6,
    block_size: int = 256,
    seed: int = SEED,
    min_recall: float = 0.93,
) -> DataFrame:
    """Return each profile's approximate ``n`` nearest neighbors by cosine similarity of factors.

    Profiles with all-zero factors are excluded. The rest are sorted along several randomly rotated
    Z-order curves (Zhang, Li and Jestes, 2012). Each ordering is split into blocks of one to two
    times ``block_size``, and each block is searched independently. Unlike hash buckets, the blocks
    stay bounded in size even when many vectors are identical.

    Recall degrades slowly as the number of profiles grows, so it is estimated on a sample and more
    ``curves`` are searched until it reaches ``min_recall``. Raises ``RuntimeError`` if it is still
    too low after ``MAX_SEARCHES`` rounds.
    """

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                1, "unit", to_list_array(normalize_rows(to_matrix(batch["factors"])))
            )

    unit_vectors = materialize(
        model.profiles.filter("exists(factors, x -> x != 0)")
        .select("profile_name", "factors")
        .mapInArrow(normalize, "profile_name string, unit array<double>")
    )
    candidate_vectors = unit_vectors.toDF("other_name", "vector")
    recall_sample = materialize(
        unit_vectors.orderBy(F.xxhash64("profile_name")).limit(RECALL_SAMPLE_SIZE)
    )
    # Each profile matches itself, so retrieve n + 1: the lowest score is the true-neighbor cutoff.
    ground_truth = retrieve_top_n(
        recall_sample.toDF("profile_name", "vector"), candidate_vectors, n + 1
    )
    thresholds = materialize(
        ground_truth.groupBy("profile_name").agg(F.min("score").alias("bar"))
    )
    is_hit = (F.col("similarity") >= F.col("bar") - TOLERANCE).cast("double")

    rng, previous_results = np.random.default_rng(seed), []
    for _ in range(MAX_SEARCHES):
        rotations = np.linalg.qr(
            rng.normal(size=(curves, model.n_factors, model.n_factors))
        ).Q
        candidates = _search_z_order_blocks(unit_vectors, rotations, n, block_size)
        deduplicated = (
            functools.reduce(
                DataFrame.union,
                [df.drop("rank") for df in previous_results],
                candidates,
            )
            .repartition("profile_name")
            .groupBy("profile_name", "other_name")
            .agg(F.max("similarity").alias("similarity"))
        )
        ranked = top_n(
            deduplicated, ["profile_name"], [F.desc("similarity"), "other_name"], n
        )
        ranked = materialize(
            ranked.select("profile_name", "rank", "other_name", "similarity")
        )
        release_tables(*previous_results)
        recall = (
            ranked.join(thresholds, "profile_name")
            .agg(F.nvl(F.avg(is_hit), F.lit(1.0)))
            .first()[0]
        )
        log.info("similar profiles have a recall of %.3f", recall)
        if recall >= min_recall:
            return ranked
        previous_results = [ranked]
    raise RuntimeError(
        f"recall stays at {recall:.3f}: search more curves or larger blocks"
    )


def _search_z_order_blocks(
    unit_vectors: DataFrame, rotations: np.ndarray, n: int, block_size: int
) -> DataFrame:
    """Return ``(profile_name, other_name, similarity)`` for the ``n`` nearest within each block."""

    def add_z_order_codes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _z_order_encode(to_matrix(batch["unit"]) @ rotations).T
            yield batch.append_column("codes", to_list_array(codes))

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("profile_name")
        names = block["profile_name"]
        vectors = to_matrix(block["unit"])
        similarities = np.clip(vectors @ vectors.T, -1, 1)
        np.fill_diagonal(similarities, np.nan)
        rows, columns, _ = top_n_per_row(similarities, n)
        result_columns = [
            names.take(rows),
            names.take(columns),
            similarities[rows, columns],
        ]
        return pa.table(
            result_columns, names=["profile_name", "other_name", "similarity"]
        )

    encoded = materialize(
        unit_vectors.mapInArrow(
            add_z_order_codes,
            "profile_name string, unit array<double>, codes array<long>",
        )
    ).selectExpr("profile_name", "unit", "posexplode(codes) AS (curve, code)")
    # Merge each curve's trailing partial block into its last full block.
    block_expr = f"least(position - 1, greatest(group_size - {block_size}, 0)) DIV {block_size} AS block"
    return (
        with_row_number(encoded, ["curve"], ["code", "profile_name"])
        .selectExpr("curve", block_expr, "profile_name", "unit")
        .repartition(get_target_partition_count(encoded.sparkSession), "curve", "block")
        .groupBy("curve", "block")
        .applyInArrow(
            search_block, "profile_name string, other_name string, similarity double"
        )
    )


def _z_order_encode(points: np.ndarray) -> np.ndarray:
    """Interleave the leading bits of coordinates in [-1, 1] into one 62-bit code per point."""
    n_dims = points.shape[-1]
    bits_per_dim = min(math.ceil(62 / n_dims), 31)
    quantized = np.clip(
        (points + 1) * 2.0 ** (bits_per_dim - 1), 0, 2**bits_per_dim - 1
    ).astype(np.int64)
    codes = np.zeros(points.shape[:-1], np.int64)
    for bit in range(min(62, bits_per_dim * n_dims)):
        level, dim = divmod(bit, n_dims)
        codes = codes << 1 | (quantized[..., dim] >> (bits_per_dim - 1 - level) & 1)
    return codes
