"""Ingestion jobs that load source files into tables and merge new data into existing tables."""

from pyspark.sql import DataFrame, SparkSession

from maltmatch.operators.catalog import (
    get_latest_names,
    get_first_review_names,
    reconcile_names,
)
from maltmatch.operators.identities import (
    merge_scores,
    resolve_profiles,
    find_unresolved_names,
)
from maltmatch.operators.ratings import CELL_KEY, with_old_rating
from maltmatch.plans.inputs import InputTables
from maltmatch.sources.catalog_files import read_catalog_files
from maltmatch.sources.quarantine import (
    get_valid_rows,
    publish_with_quarantine,
    rejected,
)
from maltmatch.sources.rating_files import read_rating_files
from maltmatch.sources.review_files import read_review_files
from maltmatch.sources.tables import OutputDirectory


def load_ratings(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Load rating files into the ``ratings`` table, recording the input order in ``seq``.

    Invalid lines go to ``ratings_quarantine`` with a reason, so that none is lost.
    """
    return publish_with_quarantine(
        read_rating_files(spark, path), OutputDirectory(spark, out_dir), "ratings"
    )


def load_catalog(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Load catalog files into the ``catalog`` table, keeping the latest name for each beer.

    Invalid lines go to ``catalog_quarantine``.
    """
    output = OutputDirectory(spark, out_dir)
    entries_df = read_catalog_files(spark, path)
    output.publish("catalog_quarantine", rejected(entries_df))
    return output.publish("catalog", get_latest_names(get_valid_rows(entries_df)))


def load_reviews(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Load review files into the ``reviews`` table, keyed by ``file`` and ``record_no``.

    Files with a missing column are listed in ``rejected_review_files``, and invalid records from
    the other files go to ``reviews_quarantine``.
    """
    output = OutputDirectory(spark, out_dir)
    read_result = read_review_files(spark, path)
    output.publish("rejected_review_files", read_result.rejected_files)
    return publish_with_quarantine(read_result.records, output, "reviews")


def merge_new_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming rating lines into ``current_ratings``, seeded from the existing ratings.

    Returns every row with its ``old_rating`` and the ``change``. Only incoming rows are written.
    The upsert is idempotent and atomic: a rerun changes no rating, and an interrupted run leaves
    the table unchanged.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputDirectory(spark, out_dir)
    table = output.table("current_ratings")
    if not table.exists():
        table.replace(inputs.cells().drop("seq"))
    previous_df = table.read()
    table.upsert(inputs.delivered_cells(output), CELL_KEY)
    return with_old_rating(table.read(), previous_df)


def catalog_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed beer's earliest name, review count and number of distinct names."""
    return get_first_review_names(InputTables(spark, data_dir).reviews())


def merge_catalog_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``merged_catalog``, filling missing names from the reviews and flagging conflicts."""
    inputs = InputTables(spark, data_dir)
    merged_df = reconcile_names(
        inputs.catalog(), get_first_review_names(inputs.reviews())
    )
    return OutputDirectory(spark, out_dir).publish("merged_catalog", merged_df)


def unify_rating_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``unified_scores``: ratings and reviews as one row of scores per person and beer.

    A profile resolves to a user if its name, ignoring case and surrounding spaces, matches exactly
    one known user. ``profile_owners`` maps every raw name to its resolved identity, and names with
    no match or an ambiguous match are reported in ``unresolved_profiles``.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputDirectory(spark, out_dir)
    reviews_df = inputs.reviews()
    owners_df = output.publish(
        "profile_owners", resolve_profiles(reviews_df, inputs.table("reviewers"))
    )
    output.publish("unresolved_profiles", find_unresolved_names(owners_df))
    return output.publish(
        "unified_scores", merge_scores(inputs.ratings(), reviews_df, owners_df)
    )
