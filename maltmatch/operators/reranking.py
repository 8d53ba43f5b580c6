"""Rerank recommendation lists to trade some predicted rating for diversity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.arrays import to_matrix, normalize_rows
from maltmatch.functions.ordering import score_sort_key_array
from maltmatch.operators.factor_model import FactorModel


def rerank_by_mmr(
    model: FactorModel, n: int, n_candidates: int = 50, diversity: float = 0.3
) -> DataFrame:
    """Select ``n`` of each profile's top ``n_candidates`` beers by maximal marginal relevance.

    Each step maximises ``(1 - diversity) * score - diversity * max_similarity``, where
    ``max_similarity`` is the largest cosine similarity between the beer's factors and those of an
    already selected beer. Ties are broken by the lowest beer id.
    """
    pool = F.sort_array(F.collect_list(F.struct("beer_id", "score", "factors")))
    candidate_pools = (
        model.best_beers(n_candidates)
        .join(model.beers.select("beer_id", "factors"), "beer_id")
        .groupBy("profile_name")
        .agg(pool.alias("pool"))
    )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _select_by_mmr(batch, n, diversity)

    return candidate_pools.mapInArrow(
        rerank, "profile_name string, rank int, beer_id long, score double"
    )


def _select_by_mmr(
    batch: pa.RecordBatch, n: int, diversity: float
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of selections per rank. All candidate pools must have the same length."""
    candidates = pc.list_flatten(batch["pool"])
    row_indices = np.arange(len(batch))
    beer_ids = candidates.field("beer_id").to_numpy().reshape(len(batch), -1)
    scores = candidates.field("score").to_numpy().reshape(beer_ids.shape)
    unit_vectors = normalize_rows(to_matrix(candidates.field("factors"))).reshape(
        *scores.shape, -1
    )

    relevance = (1 - diversity) * scores
    max_similarity = 0.0
    for rank in range(1, min(n, scores.shape[1]) + 1):
        selected = row_indices, score_sort_key_array(
            relevance - diversity * max_similarity
        ).argmax(axis=1)
        relevance[selected] = -np.inf
        cosines = np.vecdot(unit_vectors, unit_vectors[selected][:, None])
        max_similarity = cosines if rank == 1 else np.maximum(max_similarity, cosines)
        yield pa.record_batch(
            {
                "profile_name": batch["profile_name"],
                "rank": np.full(len(batch), rank, np.int32),
                "beer_id": beer_ids[selected],
                "score": scores[selected],
            }
        )
