"""The biased factor model: prediction = mean + profile bias + beer bias + dot(factors)."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.vectors import dot
from maltmatch.operators.ratings import filter_by_users
from maltmatch.operators.retrieval import score_all_pairs, retrieve_top_n
from maltmatch.workspace import materialize

DEFAULT_FACTORS = 6


@dataclass(frozen=True)
class FactorModel:
    """``profiles`` is ``(profile_name, bias, factors)``; ``beers`` is ``(beer_id, bias, factors)``.

    Both may carry further columns, such as ``n_samples``.
    """

    mean: float
    profiles: DataFrame
    beers: DataFrame
    n_factors: int = DEFAULT_FACTORS

    @classmethod
    def from_rows(cls, df: DataFrame) -> "FactorModel":
        """Rebuild a model from the output of :meth:`rows`."""
        metadata = df.select("global_mean", F.size("factors")).first()
        mean, n_factors = metadata or (0.0, DEFAULT_FACTORS)
        return cls.from_sides(df.drop("global_mean"), mean, n_factors)

    @classmethod
    def from_sides(cls, df: DataFrame, mean: float, n_factors: int) -> "FactorModel":
        """Build a model from one table of profiles and beers, keyed by ``side`` and string ``id``."""
        value_cols = [name for name in df.columns if name not in ("side", "id")]
        profiles = df.filter("side = 'profile'").selectExpr(
            "id AS profile_name", *value_cols
        )
        beers = df.filter("side = 'beer'").selectExpr(
            "try_cast(id AS long) AS beer_id", *value_cols
        )
        return cls(mean, profiles, beers, n_factors)

    def rows(self) -> DataFrame:
        """Return the whole model as one table, so that it can be saved in one commit."""

        def tag_side(side: str, df: DataFrame, key_col: str) -> DataFrame:
            return df.selectExpr(
                f"'{side}' AS side", f"string({key_col}) AS id", "*"
            ).drop(key_col)

        profiles = tag_side("profile", self.profiles, "profile_name")
        combined = profiles.unionByName(tag_side("beer", self.beers, "beer_id"))
        return combined.withColumn("global_mean", F.lit(self.mean))

    def attach(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add the biases, factors and unclipped ``prediction`` to profile-beer pairs.

        Pairs with an unknown profile or beer are dropped, or get nulls if ``how`` is ``"left"``.
        If the model has a ``variant`` column, each pair gets one row per variant, unless ``pairs``
        also has that column, in which case it is part of the join key.
        """
        variant_cols = ["variant"] if "variant" in self.beers.columns else []
        profile_key = ["profile_name", *variant_cols]
        beer_key = [
            "beer_id",
            *(name for name in variant_cols if name in pairs.columns),
        ]
        profiles, beers = self.sides(*variant_cols)
        return (
            pairs.join(beers, beer_key, how)
            .join(profiles, profile_key, how)
            .withColumn("prediction", self.prediction())
        )

    def sides(self, *extra_cols: str) -> tuple[DataFrame, DataFrame]:
        """Return the profile and beer tables with the column names :meth:`prediction` expects."""
        profile_exprs = "bias AS profile_bias", "factors AS p"
        profiles = self.profiles.selectExpr("profile_name", *extra_cols, *profile_exprs)
        beers = self.beers.selectExpr(
            "beer_id", *extra_cols, "bias AS beer_bias", "factors AS q"
        )
        return profiles, beers

    def prediction(self) -> Column:
        """Return the unclipped prediction column for rows joined to both :meth:`sides`."""
        baseline = F.lit(self.mean) + F.col("profile_bias") + F.col("beer_bias")
        return baseline + dot("p", "q", self.n_factors)

    def predict(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Like :meth:`attach`, but add only the ``prediction`` column."""
        return self.attach(pairs, how).select(*pairs.columns, "prediction")

    def error(self, cells: DataFrame) -> DataFrame:
        """Return one row of scored and unscored counts, L2 error and RMSE for non-zero ratings."""
        scored = self.predict(cells.filter("rating != 0"), "left")
        return scored.selectExpr(
            "count(prediction) AS n",
            "count(*) - count(prediction) AS n_unscored",
            "sqrt(sum(pow(rating - prediction, 2))) AS l2_error",
            "sqrt(avg(pow(rating - prediction, 2))) AS rmse",
        )

    def profile_vectors(self) -> DataFrame:
        """Return profiles with a ``vector`` whose dot product with a beer's is the prediction."""
        vector = F.concat(F.array(F.col("bias") + self.mean, F.lit(1.0)), "factors")
        return self.profiles.withColumn("vector", vector).drop("bias", "factors")

    def beer_vectors(self) -> DataFrame:
        """Return beers with the ``vector`` that pairs with :meth:`profile_vectors`."""
        vector = F.concat(F.array(F.lit(1.0), "bias"), "factors")
        return self.beers.withColumn("vector", vector).drop("bias", "factors")

    def complete(self) -> DataFrame:
        """Return ``(profile_name, beer_id, score)`` for every profile-beer pair."""
        return score_all_pairs(
            self.profile_vectors(), self.beer_vectors(), self.n_factors + 2
        )

    def best_beers(self, n: int, excluded: DataFrame | None = None) -> DataFrame:
        """Return the top ``n`` beers per profile, omitting ``excluded`` profile-beer pairs."""
        return retrieve_top_n(self.profile_vectors(), self.beer_vectors(), n, excluded)

    def best_profiles(self, n: int, excluded: DataFrame | None = None) -> DataFrame:
        """Return the top ``n`` profiles per beer, omitting ``excluded`` profile-beer pairs."""
        return retrieve_top_n(self.beer_vectors(), self.profile_vectors(), n, excluded)

    def for_profiles(self, names: DataFrame | Collection[str]) -> "FactorModel":
        """Return a copy of the model with only profiles whose ``profile_name`` is in ``names``."""
        profiles = filter_by_users(self.profiles, names, "profile_name")
        return replace(self, profiles=materialize(profiles))
