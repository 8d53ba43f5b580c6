"""Incremental updates of pair moments after rating cells change, without a full recompute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.operators.ratings import CELL_KEY, filter_by_users
from maltmatch.operators.similarity import (
    MOMENTS,
    PAIR_KEY,
    generate_corated_pairs,
    cosine_from_moments,
    aggregate_pair_moments,
)
from maltmatch.sources.tables import OutputDirectory
from maltmatch.workspace import materialize

# The columns of a stored similarity table.
SIMILARITY_COLUMNS = (*PAIR_KEY, "similarity", "support", *MOMENTS)

# A sum of squares that drops below this fraction of its old value has lost too much precision.
_CANCELLATION_THRESHOLD = 1e-4


class SimilarityStore:
    """Keeps a table of rating cells and its similarity table in sync.

    Each change has an increasing ``progress`` number that makes it idempotent. After a failure,
    retry the change with the same number: a table that has already committed it is skipped.
    """

    def __init__(self, output: OutputDirectory):
        self.cells = output.table("similarity_cells")
        self.pairs = output.table("similarity")

    def build(self, cells: DataFrame, progress: int | None = None) -> None:
        self.pairs.replace(build_similarity_table(cells), progress)
        self.cells.replace(cells, progress)

    def apply(self, changes: DataFrame, progress: int) -> DataFrame:
        """Upsert new or updated cells and return the result of :func:`compute_pair_upserts`."""
        pairs = self.pairs.read(before=progress)
        cells = self.cells.read(before=progress)
        pair_upserts = compute_pair_upserts(pairs, cells, changes)
        self.pairs.upsert(
            pair_upserts.select(*SIMILARITY_COLUMNS), PAIR_KEY, progress=progress
        )
        self.cells.upsert(changes, CELL_KEY, progress=progress)
        return pair_upserts


def build_similarity_table(cells: DataFrame) -> DataFrame:
    """Compute each pair's cosine similarity and the moments needed for incremental updates."""
    moments = aggregate_pair_moments(generate_corated_pairs(cells))
    return moments.withColumn("similarity", cosine_from_moments()).select(
        *SIMILARITY_COLUMNS
    )


def compute_pair_upserts(
    stored_pairs: DataFrame, cells: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``stored_pairs``, the similarity table of ``cells``.

    ``changes`` holds new or updated cells. Only pairs involving a changed cell are generated: each
    adds its new terms and subtracts its old ones. The result has the ``SIMILARITY_COLUMNS`` plus
    ``old_similarity`` and ``old_support``, which are null and 0 for a new pair.
    """
    old_ratings = cells.select(*CELL_KEY, F.col("rating").alias("old"))
    new_ratings = changes.select(*CELL_KEY, F.col("rating").alias("changed_to"))

    def merge_changes(old_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
        return old_cells.join(new_cells, list(CELL_KEY), "full").withColumns(
            {
                "rating": F.coalesce("changed_to", "old"),
                "changed": F.isnotnull("changed_to"),
            }
        )

    histories = materialize(
        merge_changes(filter_by_users(old_ratings, new_ratings), new_ratings)
    )
    pairs = materialize(_apply_deltas(stored_pairs, _compute_deltas(histories)))

    # Subtracting a rating far larger than all others causes catastrophic cancellation, so recompute
    # those pairs from scratch.
    imprecise_pairs = pairs.filter("cancelled").drop("support", *MOMENTS)
    updated_pairs = pairs.filter("NOT cancelled")
    if not imprecise_pairs.isEmpty():
        beers = materialize(
            imprecise_pairs.selectExpr("explode(array(beer_a, beer_b)) AS beer_id")
        )
        affected_cells = merge_changes(
            *(
                df.join(beers, "beer_id", "left_semi")
                for df in (old_ratings, new_ratings)
            )
        )
        recomputed = aggregate_pair_moments(
            generate_corated_pairs(materialize(affected_cells))
        )
        updated_pairs = updated_pairs.unionByName(
            materialize(imprecise_pairs.join(recomputed, list(PAIR_KEY)))
        )
    return updated_pairs.withColumn("similarity", cosine_from_moments()).select(
        *SIMILARITY_COLUMNS, "old_similarity", "old_support"
    )


def _compute_deltas(histories: DataFrame) -> DataFrame:
    """Aggregate the terms to add (``_in``) and subtract (``_out``) per pair with a changed cell."""
    pairs = generate_corated_pairs(histories, ("rating", "old"), involving="changed")
    was_corated = "old_a IS NOT NULL AND old_b IS NOT NULL"
    agg_exprs = ["count(*) AS support_in", f"count_if({was_corated}) AS support_out"]
    for name, term in MOMENTS.items():
        agg_exprs.append(f"sum({term}) AS {name}_in")
        agg_exprs.append(
            f"sum(IF({was_corated}, {term.replace('rating', 'old')}, 0)) AS {name}_out"
        )
    return pairs.groupBy(*PAIR_KEY).agg(*map(F.expr, agg_exprs))


def _apply_deltas(stored_pairs: DataFrame, deltas: DataFrame) -> DataFrame:
    has_unchanged_raters = "coalesce(support > support_out, false)"
    totals = {
        name: f"IF({has_unchanged_raters}, {name} - {name}_out, 0) + {name}_in"
        for name in MOMENTS
    }
    lost_precision = " OR ".join(
        f"isnan({totals[name]}) OR {totals[name]} < {_CANCELLATION_THRESHOLD}D * {name}"
        for name in ("sum_aa", "sum_bb")
    )
    return deltas.join(stored_pairs, list(PAIR_KEY), "left").selectExpr(
        *PAIR_KEY,
        "similarity AS old_similarity",
        "coalesce(support, 0) AS old_support",
        "coalesce(support, 0) - support_out + support_in AS support",
        *[f"{total} AS {name}" for name, total in totals.items()],
        f"{has_unchanged_raters} AND ({lost_precision}) AS cancelled",
    )
