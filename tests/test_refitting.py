import numpy as np
import pandas as pd

from maltmatch.functions.scores import ASPECTS, factor_rating
from maltmatch.operators.online import update_profiles_online
from maltmatch.operators.ratings import filter_positive_ratings, compute_ratings
from maltmatch.plans import reports
from maltmatch.plans.inputs import InputTables
from tests import brute_force
from tests.helpers import (
    SMALL_BATCH_CONF,
    assert_same_rows,
    load_rating_cells,
    override_spark_conf,
)


def solve_factors(
    samples: pd.DataFrame, key_col: str, fixed_key_col: str, fixed_factors: dict
) -> dict:
    solved_factors = {}
    for key, group in samples.groupby(key_col):
        fixed_matrix = np.array(
            [fixed_factors[fixed_key] for fixed_key in group[fixed_key_col]]
        )
        features = np.column_stack([np.ones(len(group)), fixed_matrix[:, 1:]])
        targets = group.rating - 3.25 - fixed_matrix[:, 0]
        solved_factors[key] = brute_force.solve_ridge(
            features, targets, 0.01 * len(group)
        )
    return solved_factors


def test_aspect_weights_match_least_squares(spark, data_dir):
    expected = []
    for user, cells in load_rating_cells(data_dir).groupby("user_id"):
        if len(cells) >= 5:
            weights = brute_force.solve_ridge(
                cells[list(ASPECTS)].to_numpy(), cells.overall, 1, 0.25
            )
            expected.append(
                (user, len(cells), *weights, *np.where(weights.round(9) > 0.25, 2, 1))
            )
    assert_same_rows(reports.learn_aspect_weights(spark, data_dir), expected)


def test_composed_updates_match_sequential_updates_when_profile_spans_batches(
    spark, odd_dir
):
    inputs = InputTables(spark, odd_dir)
    ratings_df = filter_positive_ratings(
        compute_ratings(inputs.reviews(), factor_rating(), "profile_name")
    )
    updated_df = update_profiles_online(inputs.stored_model(), ratings_df).selectExpr(
        "profile_name",
        "n_updates",
        "bias",
        *[f"factors[{i}] AS f{i}" for i in range(6)],
    )
    with override_spark_conf(spark, SMALL_BATCH_CONF):
        assert_same_rows(updated_df, brute_force.apply_online_updates(odd_dir))
