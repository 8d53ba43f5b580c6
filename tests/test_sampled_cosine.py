from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from maltmatch.operators import sampled_cosine
from maltmatch.operators.sampled_cosine import estimate_cosine_similarity
from maltmatch.plans import estimates, similarity_sql
from tests.helpers import (
    assert_same_rows,
    load_rating_cells,
    check_write_plans,
    run_sql,
    to_pandas,
)

PAIR_KEY = ["beer_a", "beer_b"]
HALF_STEP_RATINGS = np.arange(2, 11) / 2


def assert_close_cosines(actual: pd.DataFrame, expected: pd.DataFrame) -> pd.DataFrame:
    """Assert that ``actual`` has exactly the pairs with at least ten common raters, within tolerance.

    Errors are checked over all pairs and again over the inexact (sampled) pairs alone.
    Return the estimates joined to the exact values.
    """
    merged = actual.merge(expected, on=PAIR_KEY, validate="one_to_one")
    assert len(actual) == (merged.support >= 10).sum() == (expected.support >= 10).sum()
    merged["error"] = (merged.approx_similarity - merged.similarity).abs()
    for errors in (merged.error, merged.error[merged.error > 1e-9]):
        assert errors.empty or (
            (errors <= 0.005).mean() >= 0.9 and (errors <= 0.05).mean() >= 0.99
        )
    return merged


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes the rated cells of a user-by-beer matrix to Parquet and reads them back."""

    def write_cells(ratings: np.ndarray, is_rated: np.ndarray):
        users, beers = np.nonzero(is_rated)
        table = pa.table(
            {"user_id": users, "beer_id": beers, "rating": ratings[is_rated]}
        )
        pq.write_table(table, tmp_path / "cells", row_group_size=100_000)
        return spark.read.parquet(str(tmp_path / "cells"))

    return write_cells


@pytest.fixture
def estimated(stored):
    """Return a function that estimates a matrix's cosines, validates them and joins the exact values."""

    def estimate_and_validate(
        ratings: np.ndarray, is_rated: np.ndarray
    ) -> pd.DataFrame:
        values = np.where(is_rated, ratings, 0.0)
        mask = is_rated.astype(float)
        squared_sums = (values * values).T @ mask
        cosines = (
            values.T
            @ values
            / (np.sqrt(squared_sums) * np.sqrt(squared_sums.T)).clip(1e-300)
        )
        a, b = np.triu_indices(is_rated.shape[1], 1)
        expected = {"similarity": cosines[a, b], "support": (mask.T @ mask)[a, b]}
        with check_write_plans():
            actual = to_pandas(estimate_cosine_similarity(stored(ratings, is_rated)))
        merged = assert_close_cosines(
            actual, pd.DataFrame({"beer_a": a, "beer_b": b, **expected})
        )
        merged["sampled"] = merged.n_counted < merged.support
        assert (merged.error[~merged.sampled] < 1e-9).all()
        return merged

    return estimate_and_validate


def test_estimated_cosines_are_within_tolerance(spark, data_dir):
    expected = run_sql(data_dir, similarity_sql.COSINE_SIMILARITY).to_pandas()
    assert_close_cosines(
        to_pandas(estimates.approx_item_similarity(spark, data_dir)), expected
    )


def test_popular_pairs_are_sampled_and_rare_pairs_are_exact(estimated):
    rng = np.random.default_rng(2)
    is_rated = rng.random((30_000, 30)) < 0.8 * 0.8 ** np.arange(30)
    pairs = estimated(rng.normal(3.7, 0.6, is_rated.shape), is_rated)
    assert (
        pairs.sampled[pairs.beer_b < 3].all()
        and not pairs.sampled[pairs.beer_b > 11].any()
    )


def test_high_variance_pairs_get_larger_samples_and_calibrated_standard_errors(
    estimated,
):
    rng = np.random.default_rng(3)
    is_rated = rng.random((150_000, 16)) < 0.6
    low_var = rng.choice([3.5, 4.0], is_rated.shape)
    high_var = rng.choice(HALF_STEP_RATINGS, is_rated.shape)
    pairs = estimated(np.where(np.arange(16) < 4, low_var, high_var), is_rated)
    low_var_pairs = pairs[pairs.beer_b < 4]
    high_var_pairs = pairs[pairs.beer_a >= 4]
    assert (
        pairs.sampled.all()
        and 20 * low_var_pairs.n_counted.max() < high_var_pairs.n_counted.min()
    )
    assert (
        0.6
        < np.sqrt(((high_var_pairs.error / high_var_pairs.standard_error) ** 2).mean())
        < 1.4
    )


def test_skips_sampling_when_support_is_too_low_for_variance(estimated):
    rng = np.random.default_rng(5)
    is_rated = rng.random((20_000, 30)) < 0.4
    assert not estimated(
        rng.choice(HALF_STEP_RATINGS, is_rated.shape), is_rated
    ).sampled.any()


@pytest.mark.parametrize(
    ("users", "beers", "share"), [(20_000, 30, 0.4), (100_000, 16, 0.6)]
)
def test_realistic_ratings_with_rare_outliers(
    estimated, sample_dir, users, beers, share
):
    rng = np.random.default_rng(6)
    is_rated = rng.random((users, beers)) < share
    pairs = estimated(
        rng.choice(load_rating_cells(sample_dir).rating.sort_values(), is_rated.shape),
        is_rated,
    )
    assert users < 100_000 or pairs.sampled.all()


def test_popular_beers_with_low_rater_overlap_are_still_paired(estimated):
    rng = np.random.default_rng(4)
    same_group = np.arange(60_000)[:, None] % 2 == np.arange(20) % 2
    is_rated = rng.random(same_group.shape) < np.where(same_group, 0.7, 0.001)
    pairs = estimated(rng.normal(3.7, 0.6, is_rated.shape), is_rated)
    assert len(pairs) == 190 and list(pairs.sampled) == list(
        (pairs.beer_a - pairs.beer_b) % 2 == 0
    )


def test_low_overlap_beer_recomputes_only_its_own_pairs(estimated):
    rng = np.random.default_rng(7)
    is_isolated_user = np.arange(20_000)[:, None] % 2 == 1
    is_rated = is_isolated_user == (np.arange(8) == 5)
    # Beer 5 shares twelve raters (none in the first sample) with five beers, and three with a sixth.
    is_rated[2000:2024:2, 5], is_rated[2000:2024:2, 6:], is_rated[2001:2007:2, 6] = (
        True,
        False,
        True,
    )
    captured_sums = []
    original_sample_sums = sampled_cosine._sample_sums

    def spy_sample_sums(*args):
        captured_sums.append(to_pandas(sums_df := original_sample_sums(*args)))
        return sums_df

    with mock.patch.object(sampled_cosine, "_sample_sums", spy_sample_sums):
        pairs = estimated(rng.choice([3.5, 4.0], is_rated.shape), is_rated)
    assert 5 not in captured_sums[0][PAIR_KEY].to_numpy() and len(pairs) == 21 + 5
    assert all((sums[PAIR_KEY] == 5).any(axis=1).all() for sums in captured_sums[1:])


def test_beers_with_extreme_outlier_or_all_zero_ratings_are_not_sampled(estimated):
    ratings = np.random.default_rng(8).choice([3.5, 4.0], (5_000, 5))
    ratings[17, 3], ratings[:, 4] = 1e100, 0.0
    pairs = estimated(ratings, np.ones(ratings.shape, bool))
    assert list(pairs.sampled) == list(pairs.beer_b < 3)


def test_seeded_sampling_is_deterministic_regardless_of_row_order(stored):
    ratings = np.random.default_rng(9).choice([3.0, 4.0], (5_000, 3))
    cells_df = stored(ratings, np.ones(ratings.shape, bool))
    baseline = estimate_cosine_similarity(cells_df, seed=1).toArrow()
    assert max(baseline["n_counted"].to_pylist()) < 2_500
    assert_same_rows(
        estimate_cosine_similarity(cells_df.repartition(5), seed=1), baseline
    )
