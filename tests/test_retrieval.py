import logging

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from maltmatch.functions.arrays import to_list_array
from maltmatch.operators.factor_model import FactorModel
from maltmatch.operators.near_search import find_similar_profiles
from maltmatch.operators.retrieval import retrieve_top_n
from maltmatch.plans import estimates, serving_sql
from maltmatch.plans.inputs import InputTables
from tests.helpers import (
    assert_same_rows,
    read_pandas,
    run_sql,
    load_factor_table,
    to_pandas,
)


def compute_prediction_matrix(data_dir: str) -> pd.DataFrame:
    """Return predicted ratings with a row per profile and a column per beer, in ascending beer ID order."""
    profiles = load_factor_table(data_dir, "user_factors")
    beers = dict(sorted(load_factor_table(data_dir, "beer_factors").items()))
    p = np.array(list(profiles.values()))
    q = np.array(list(beers.values()))
    return pd.DataFrame(
        3.25 + p[:, :1] + q[:, 0] + p[:, 1:] @ q[:, 1:].T, profiles, beers
    )


def assert_approximate_top_k(actual: pd.DataFrame, exact_scores: pd.DataFrame) -> None:
    """Assert ten distinct, correctly scored and ranked results per row of ``exact_scores``.

    At least 90% of all results must be in their row's exact top ten.
    """
    actual = actual.set_axis(["owner", "rank", "entry", "score"], axis=1)
    actual = actual.sort_values(["owner", "rank"])
    assert list(actual["rank"]) == list(range(1, 11)) * len(exact_scores)
    assert not actual.duplicated(["owner", "entry"]).any()
    assert (actual.groupby("owner").score.diff().dropna() <= 0).all()
    row_idx = exact_scores.index.get_indexer(actual.owner)
    col_idx = exact_scores.columns.get_indexer(actual.entry)
    np.testing.assert_allclose(
        actual.score, exact_scores.to_numpy()[row_idx, col_idx], atol=1e-12
    )
    top_k_cutoffs = np.partition(exact_scores.to_numpy(), -10)[:, -10]
    assert (actual.score >= top_k_cutoffs[row_idx] - 1e-9).mean() >= 0.9


def compute_cosine_matrix(names: np.ndarray, factors: np.ndarray) -> pd.DataFrame:
    names = names[factors.any(axis=1)]
    factors = factors[factors.any(axis=1)]
    normalized = factors / np.linalg.norm(factors, axis=1, keepdims=True)
    return pd.DataFrame(
        normalized @ normalized.T - 9 * np.eye(len(normalized)), names, names
    )


def test_top_n_is_independent_of_tile_size(spark, odd_dir):
    inputs = InputTables(spark, odd_dir)
    model = inputs.stored_model()
    expected = run_sql(odd_dir, serving_sql.AUDIENCES)
    vector_dfs = model.beer_vectors(), model.profile_vectors()
    actual_df = retrieve_top_n(*vector_dfs, 10, inputs.reviews(), tile_vectors=9)
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_small_catalog_returns_each_beer_once_even_with_negative_scores(spark):
    profiles_df = spark.sql(
        "VALUES ('x', -9D, array(1D)) AS t(profile_name, bias, factors)"
    )
    beers_df = spark.sql(
        "VALUES (20L, 0D, array(1D)), (9L, 1D, array(0D)), (3L, 0D, array(0D))"
        " AS t(beer_id, bias, factors)"
    )
    assert_same_rows(
        FactorModel(3.0, profiles_df, beers_df, n_factors=1).best_beers(10),
        [("x", 9, -5.0, 1), ("x", 20, -5.0, 2), ("x", 3, -6.0, 3)],
    )


def test_approx_top_n_meets_recall_target(spark, data_dir):
    actual = to_pandas(estimates.approx_top_n_factorized(spark, data_dir))
    assert_approximate_top_k(actual, compute_prediction_matrix(data_dir))


def test_similar_profiles_in_stored_model(spark, data_dir):
    user_factors = read_pandas(data_dir, "user_factors")
    exact_scores = compute_cosine_matrix(
        user_factors.profile_name.to_numpy(), np.stack(user_factors.factors)
    )
    assert_approximate_top_k(
        to_pandas(estimates.approx_similar_profiles(spark, data_dir)), exact_scores
    )


@pytest.mark.parametrize("copies", [0, 2000])
def test_similar_profiles_across_many_blocks(spark, copies):
    factors = np.random.default_rng(0).normal(size=(6000, 6))
    factors[:copies] = factors[0]
    names = np.array([f"p{i}" for i in range(len(factors))], object)
    arrow_table = pa.table({"profile_name": names, "factors": to_list_array(factors)})
    profiles_df = spark.createDataFrame(arrow_table)
    actual = to_pandas(
        find_similar_profiles(FactorModel(0.0, profiles_df, profiles_df), 10)
    )
    assert_approximate_top_k(actual, compute_cosine_matrix(names, factors))


def test_search_adds_curves_until_recall_target_is_met(spark, caplog):
    factors = np.random.default_rng(0).normal(size=(3000, 6))
    names = np.array([f"p{i}" for i in range(len(factors))], object)
    arrow_table = pa.table({"profile_name": names, "factors": to_list_array(factors)})
    profiles_df = spark.createDataFrame(arrow_table)
    with caplog.at_level(logging.INFO, "maltmatch"):
        actual_df = find_similar_profiles(
            FactorModel(0.0, profiles_df, profiles_df), 10, curves=2
        )
    assert [record.args[0] for record in caplog.records if "recall" in record.msg][
        0
    ] < 0.9
    assert_approximate_top_k(
        to_pandas(actual_df), compute_cosine_matrix(names, factors)
    )
