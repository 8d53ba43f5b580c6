"""Beer name lookup and reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.labels import first_matching_label
from maltmatch.functions.text import parse_integer
from maltmatch.operators.ratings import get_latest_records

# Maximum estimated catalog size for a broadcast join.
_BROADCAST_THRESHOLD_BYTES = 32_000_000


def get_latest_names(entries: DataFrame) -> DataFrame:
    """``(beer_id, beer_name)`` from each beer's last catalog entry, even if that name is null."""
    return get_latest_records(entries, ["beer_id"], ["beer_name"]).drop("seq")


def get_first_review_names(reviews: DataFrame) -> DataFrame:
    """Return the name on each beer's first review, with ``n_reviews`` and distinct ``n_names``."""
    name_counts = (
        reviews.filter(F.isnotnull("beer_id"))
        .groupBy("beer_id", "beer_name")
        .agg(F.min("seq").alias("seq"), F.count("*").alias("n_reviews"))
    )
    return name_counts.groupBy("beer_id").agg(
        F.min_by("beer_name", "seq").alias("beer_name"),
        F.sum("n_reviews").alias("n_reviews"),
        F.count("beer_name").alias("n_names"),
    )


def attach_names(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``beer_name``, null for beers not in the catalog. String ids are matched as integers.

    Pass a materialized ``catalog`` so Spark can broadcast it if it is small, or otherwise split
    the skewed partitions caused by very popular beers.
    """
    join_key = F.col("beer_id")
    if dict(df.dtypes)["beer_id"] == "string":
        join_key = parse_integer(join_key)
    names = catalog.select(F.col("beer_id").alias("_listed_id"), "beer_name")
    return df.join(names, join_key == F.col("_listed_id"), "left").drop("_listed_id")


def format_ranked_lists(
    ranked: DataFrame,
    catalog: DataFrame,
    owner_col: str,
    *extra_cols: str,
    in_order: bool = False,
) -> DataFrame:
    """Format ranked beers with the schema and per-file sort order of all published lists.

    Set ``in_order`` if each partition is already sorted by ``owner_col`` and rank. If the catalog
    is small enough to broadcast, the rows then stream to the output without a sort that could
    spill.
    """
    size_expr = "32 * count(*) + nvl(sum(octet_length(beer_name)), 0)"
    if (
        in_order
        and catalog.selectExpr(size_expr).first()[0] <= _BROADCAST_THRESHOLD_BYTES
    ):
        with_names = attach_names(ranked, F.broadcast(catalog))
    else:
        with_names = attach_names(ranked, catalog).sortWithinPartitions(
            owner_col, "rank"
        )
    return with_names.select(
        owner_col, "rank", "beer_id", "beer_name", "score", *extra_cols
    )


def reconcile_names(catalog: DataFrame, review_names: DataFrame) -> DataFrame:
    """Fill missing catalog names from reviews; ``status`` records how the two sources compare."""
    status = first_matching_label(
        {
            "unnamed": F.isnull("beer_name"),
            "catalog_only": F.isnull("review_name"),
            "reviews_only": F.isnull("catalog_name"),
            "same": F.col("catalog_name") == F.col("review_name"),
        },
        otherwise="differs",
    )
    return (
        catalog.selectExpr("beer_id", "beer_name AS catalog_name")
        .join(
            review_names.selectExpr("beer_id", "beer_name AS review_name"),
            "beer_id",
            "full",
        )
        .withColumn("beer_name", F.coalesce("catalog_name", "review_name"))
        .select(
            "beer_id",
            "beer_name",
            "catalog_name",
            "review_name",
            status.alias("status"),
        )
    )
