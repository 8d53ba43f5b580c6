"""Shared job inputs, derived from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from maltmatch.functions.scores import factor_rating, weighted_rating
from maltmatch.operators.catalog import get_latest_names, get_first_review_names
from maltmatch.operators.factor_model import FactorModel
from maltmatch.operators.ratings import (
    CELL_KEY,
    filter_positive_ratings,
    build_rating_matrix,
)
from maltmatch.sources.catalog_files import parse_catalog_lines
from maltmatch.sources.dataset import read_table, rename_review_columns
from maltmatch.sources.quarantine import get_valid_rows, publish_with_quarantine
from maltmatch.sources.rating_files import parse_rating_lines, with_integer_ids
from maltmatch.sources.tables import OutputDirectory, Table
from maltmatch.workspace import materialize

# The global mean of the model in ``user_factors`` and ``beer_factors``, which do not record it.
STORED_MODEL_MEAN = 3.25


class InputTables:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def ratings(self) -> DataFrame:
        """Return the raw ratings used by the neighborhood jobs."""
        return self.table("beer_ratings")

    def reviews(self) -> DataFrame:
        """Return the reviews used by the factor model jobs."""
        return rename_review_columns(self.table("beer_reviews"))

    def requests(self) -> DataFrame:
        return self.table("rec_requests")

    def catalog(self) -> DataFrame:
        """Return the latest catalog name for each beer."""
        entries_df = get_valid_rows(parse_catalog_lines(self.table("catalog_lines")))
        return materialize(get_latest_names(entries_df))

    def review_names(self) -> DataFrame:
        """Return each beer's name from its first review."""
        return materialize(get_first_review_names(self.reviews()))

    def cells(self) -> DataFrame:
        """Return the rating matrix: the latest weighted rating for each user and beer."""
        return build_rating_matrix(self.ratings(), weighted_rating())

    def stored_cells(self) -> DataFrame:
        """Materialize :meth:`cells` without ``seq``, so that repeated reads share one scan."""
        return materialize(self.cells().drop("seq"))

    def delivered_cells(self, output: OutputDirectory) -> DataFrame:
        """Build a rating matrix from incoming lines, quarantining invalid ones in ``output``."""
        parsed_df = with_integer_ids(parse_rating_lines(self.table("rating_lines")))
        valid_df = publish_with_quarantine(parsed_df, output, "delivery")
        return build_rating_matrix(valid_df, weighted_rating()).select(
            *CELL_KEY, "rating"
        )

    def review_cells(self) -> DataFrame:
        """Return the latest factor rating for each profile and beer."""
        return build_rating_matrix(self.reviews(), factor_rating(), "profile_name")

    def samples(self) -> DataFrame:
        return filter_positive_ratings(self.review_cells())

    def stored_model(self, path: str | None = None) -> FactorModel:
        """Load the model saved at ``path``, with its own mean, or default to the input model."""
        if path is not None:
            return FactorModel.from_rows(
                Table(self.spark, path).read().drop("n_samples")
            )
        profile_factors_df = self.table("user_factors")
        beer_factors_df = self.table("beer_factors")
        return FactorModel(STORED_MODEL_MEAN, profile_factors_df, beer_factors_df)
