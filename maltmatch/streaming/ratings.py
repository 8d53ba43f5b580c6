"""Streaming jobs that consume ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.scores import (
    NEIGHBORHOOD_WEIGHTS,
    AspectWeights,
    weighted_rating,
)
from maltmatch.operators.incremental import SimilarityStore
from maltmatch.operators.ratings import CELL_KEY, compute_ratings, build_rating_matrix
from maltmatch.operators.similarity import PAIR_KEY
from maltmatch.sources.quarantine import get_valid_rows, rejected
from maltmatch.sources.rating_files import parse_rating_lines
from maltmatch.sources.tables import OutputDirectory
from maltmatch.streaming.job import StreamJob, update_running_totals
from maltmatch.workspace import cached, materialize


def ingest_rating_lines(
    lines: DataFrame,
    output: OutputDirectory,
    weights: AspectWeights = NEIGHBORHOOD_WEIGHTS,
) -> StreamJob:
    """Append valid lines to ``ratings`` and invalid lines to ``ratings_quarantine``.

    Also updates ``beer_totals``. The result is the rating count and mean rating per beer,
    including repeat ratings.
    """

    def write_batch(validated: DataFrame, batch_id: int) -> None:
        with cached(validated):
            output.table("ratings_quarantine").append(rejected(validated), batch_id)
            output.table("ratings").append(get_valid_rows(validated), batch_id)
            increments = get_valid_rows(validated).select(
                "beer_id",
                F.lit(1).alias("n_ratings"),
                weighted_rating(weights).alias("total"),
            )
            update_running_totals(
                output.table("beer_totals"), increments, "beer_id", batch_id
            )

    def compute_means(totals: DataFrame) -> DataFrame:
        return totals.selectExpr(
            "beer_id", "n_ratings", "total / n_ratings AS mean_rating"
        )

    return StreamJob(
        "beer_totals",
        output,
        parse_rating_lines(lines),
        write_batch,
        view=compute_means,
    )


def maintain_rating_matrix(
    submissions: DataFrame,
    output: OutputDirectory,
    weights: AspectWeights = NEIGHBORHOOD_WEIGHTS,
) -> StreamJob:
    """Upsert each cell's latest rating into ``live_ratings``, by ``seq`` and not arrival order."""
    cells = (
        compute_ratings(submissions, weighted_rating(weights))
        .groupBy(*CELL_KEY)
        .agg(
            F.max("seq").alias("seq"),
            F.max_by("rating", "seq").alias("rating"),
            F.count("*").alias("n_versions"),
        )
    )
    return StreamJob.upserting("live_ratings", output, cells, CELL_KEY)


def maintain_similarity(
    submissions: DataFrame,
    output: OutputDirectory,
    weights: AspectWeights = NEIGHBORHOOD_WEIGHTS,
    min_support: int = 2,
) -> StreamJob:
    """Incrementally update ``similarity``, retracting a rating when its user replaces it.

    Each micro-batch generates only the pairs that involve a changed cell. The result contains the
    pairs with at least ``min_support`` common raters.
    """
    store = SimilarityStore(output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = build_rating_matrix(batch, weighted_rating(weights))
        if not store.cells.exists():
            store.build(materialize(incoming), batch_id)
            return
        existing = store.cells.read().selectExpr(*CELL_KEY, "seq AS stored_seq")
        updates = incoming.join(existing, list(CELL_KEY), "left").filter(
            "nvl(seq > stored_seq, true)"
        )
        store.apply(materialize(updates.drop("stored_seq")), batch_id)

    def read_supported_pairs(_: DataFrame) -> DataFrame:
        pairs = store.pairs.read().filter(F.col("support") >= min_support)
        return pairs.select(*PAIR_KEY, "similarity", "support")

    return StreamJob(
        "similarity_cells", output, submissions, write_batch, view=read_supported_pairs
    )
