"""Tests for trained models, with helpers for holdout evaluation."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansSummary
from pyspark.sql import functions as F

from maltmatch.operators import clustering
from maltmatch.operators.clustering import cluster_profiles
from maltmatch.operators.factor_model import FactorModel
from maltmatch.plans import reports
from maltmatch.plans.inputs import InputTables
from tests.helpers import (
    assert_same_rows,
    read_pandas,
    to_pandas,
)

CELL_KEY = ["user_id", "beer_id"]


def split(
    pdf: pd.DataFrame, user_col: str, min_rows: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    seq_by_user = pdf.groupby(user_col).seq
    is_holdout = (pdf.seq == seq_by_user.transform("max")) & (
        seq_by_user.transform("size") >= min_rows
    )
    return pdf[~is_holdout], pdf[is_holdout]


def count_popularity_hits(train: pd.DataFrame, holdout: pd.DataFrame) -> int:
    """Count holdout beers that are among their user's ten most popular unseen beers."""
    popular_beers = (
        train.groupby("beer_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    seen = train.groupby("user_id").beer_id.apply(set)
    return sum(
        beer
        in [b for b in popular_beers[: len(seen[user]) + 10] if b not in seen[user]][
            :10
        ]
        for user, beer in zip(holdout.user_id, holdout.beer_id)
    )


def assert_recommends_unseen_beers(
    recs: pd.DataFrame, train: pd.DataFrame, users
) -> None:
    unseen_counts = (
        train.beer_id.nunique() - train.groupby("user_id").size()[list(users)]
    )
    expected_lengths = unseen_counts[unseen_counts > 0].clip(upper=10)
    assert recs.groupby("user_id").size().to_dict() == expected_lengths.to_dict()
    assert recs.merge(train, on=CELL_KEY).empty and not recs.duplicated(CELL_KEY).any()
    ranked_by_user = recs.sort_values("rank").groupby("user_id")
    assert (
        np.isfinite(recs.score).all()
        and (ranked_by_user.score.diff().dropna() <= 0).all()
    )


def test_empty_segment_raises_error(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_STARTS", 1)
    monkeypatch.setattr(KMeansSummary, "clusterSizes", [0] * 8)
    with pytest.raises(RuntimeError, match="segments empty"):
        reports.segment_profiles(spark, odd_dir)


def test_segment_clustering_converges(spark, data_dir):
    pdf = to_pandas(reports.segment_profiles(spark, data_dir))
    pdf = read_pandas(data_dir, "user_factors").merge(
        pdf, how="left", validate="one_to_one"
    )
    points = np.stack(pdf.factors)
    assert set(pdf.segment) == set(range(8))
    centroids = np.stack(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        pdf.distance, distances[pdf.index, pdf.segment], atol=1e-12
    )
    assert (pdf.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (pdf.distance**2).sum() <= 0.6 * np.square(
        points - points.mean(axis=0)
    ).sum()
    assert (pdf.groupby(pdf.factors.map(tuple)).segment.nunique() == 1).all()


def test_segments_do_not_depend_on_row_order(spark, odd_dir):
    model = InputTables(spark, odd_dir).stored_model()
    shuffled_df = model.profiles.repartition(3).sortWithinPartitions(F.rand(4))
    actual = cluster_profiles(FactorModel(model.mean, shuffled_df, model.beers))
    assert_same_rows(actual, cluster_profiles(model).toArrow())


@pytest.mark.parametrize("distinct", [1, 8])
def test_few_distinct_vectors_each_get_a_segment(spark, distinct):
    profiles_df = spark.range(200).selectExpr(
        "string(id) AS profile_name",
        f"array(pow(least(id, {distinct - 1}), 3)) AS factors",
    )
    pdf = to_pandas(
        cluster_profiles(FactorModel(0.0, profiles_df, profiles_df, n_factors=1))
    )
    assert pdf.segment.nunique() == distinct and (pdf.distance == 0).all()
