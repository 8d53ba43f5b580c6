import logging

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from maltmatch.operators.factor_model import FactorModel
from maltmatch.operators.training import Trainer, ModelVariant, get_merge_epochs
from maltmatch.plans.inputs import InputTables
from tests import brute_force
from tests.helpers import assert_same_rows, load_samples, to_pandas


def collect_model_params(model: FactorModel) -> dict:
    rows = model.rows().collect()
    return {(row.side, row.id): np.array([row.bias, *row.factors]) for row in rows}


def compute_rmse(params: dict, samples: pd.DataFrame) -> float:
    p = np.array([params["profile", name] for name in samples.profile_name])
    q = np.array([params["beer", str(beer_id)] for beer_id in samples.beer_id])
    predictions = (
        samples.rating.mean() + p[:, 0] + q[:, 0] + np.vecdot(p[:, 1:], q[:, 1:])
    )
    return float(np.sqrt(np.mean((samples.rating - predictions) ** 2)))


def to_sgd_samples(samples: pd.DataFrame, global_mean: float) -> list[tuple]:
    rows = zip(samples.profile_name, samples.beer_id, samples.rating)
    return [
        (("profile", name), ("beer", str(beer_id)), rating - global_mean)
        for name, beer_id, rating in rows
    ]


@pytest.fixture(scope="module")
def odd_trainer(spark, odd_dir) -> Trainer:
    return Trainer(InputTables(spark, odd_dir).review_cells())


@pytest.fixture(scope="module")
def odd_fit(odd_trainer):
    return odd_trainer.fit(7, report_every=1)


def test_short_runs_merge_more_often_than_long_runs():
    assert get_merge_epochs(20) == list(range(1, 21))
    assert get_merge_epochs(150) == [1, 2, 4, *range(10, 151, 10)]
    assert get_merge_epochs(3, merge_every=10) == [1, 2, 3]


def test_fit_rejects_stopping_between_merge_epochs(odd_trainer):
    with pytest.raises(ValueError, match="save or stop only"):
        odd_trainer.fit(150, stop_after=15)


@pytest.mark.parametrize("folder", ["odd_dir", "learnable_dir"])
def test_single_shard_with_batch_size_one_matches_sequential_sgd_for_any_key_size(
    spark, request, folder
):
    samples_df = InputTables(spark, request.getfixturevalue(folder)).samples()
    trainer = Trainer(samples_df, min_shards=1, waves=samples_df.count())
    initial_model = trainer.initial_model()
    expected = collect_model_params(initial_model)
    ordered_samples = to_pandas(trainer.schedule(range(3))).sort_values(
        ["epoch", "position"]
    )
    brute_force.descend(expected, to_sgd_samples(ordered_samples, initial_model.mean))
    for key, params in collect_model_params(trainer.fit(3).model()).items():
        np.testing.assert_allclose(params, expected[key], atol=1e-12)


def test_rmse_with_many_small_shards_is_close_to_sequential_sgd(spark, learnable_dir):
    samples = load_samples(learnable_dir)
    # This shard size also splits the profiles with the most reviews across shards.
    trainer = Trainer(InputTables(spark, learnable_dir).samples(), shard_samples=200)
    initial_model = trainer.initial_model()
    baseline_params = collect_model_params(initial_model)
    for epoch in range(20):
        brute_force.descend(
            baseline_params,
            to_sgd_samples(
                samples.sample(frac=1, random_state=epoch), initial_model.mean
            ),
        )
    assert trainer.shards > 30
    assert compute_rmse(
        collect_model_params(trainer.fit(20).model()), samples
    ) < 1.15 * compute_rmse(baseline_params, samples)


@pytest.mark.parametrize("shards", [8, 64])
def test_rmse_stays_within_threshold_with_hot_key_across_shard_counts(
    spark, learnable_dir, shards
):
    samples = load_samples(learnable_dir)[["profile_name", "beer_id", "rating"]]
    profile_names = [f"fan{i}" for i in range(len(samples) // 2)]
    ratings = np.random.default_rng(0).uniform(2, 5, len(profile_names))
    hot_key_samples = pd.DataFrame(
        {"profile_name": profile_names, "beer_id": -99, "rating": ratings}
    )
    samples = pd.concat([samples, hot_key_samples], ignore_index=True)
    model = (
        Trainer(spark.createDataFrame(pa.table(samples)), min_shards=shards)
        .fit()
        .model()
    )
    assert (
        compute_rmse(collect_model_params(model), samples) <= samples.rating.std() / 2
    )


def test_model_depends_on_seed_but_not_row_order(spark, odd_dir, odd_fit):
    shuffled_df = (
        InputTables(spark, odd_dir)
        .review_cells()
        .repartition(5)
        .sortWithinPartitions(F.rand(1))
    )
    expected = odd_fit.model().rows().toArrow()
    assert_same_rows(Trainer(shuffled_df).fit(7).model().rows(), expected, tolerance=0)
    seed1_params, seed2_params = (
        collect_model_params(Trainer(shuffled_df, seed=seed).initial_model())
        for seed in (1, 2)
    )
    assert not any(
        np.allclose(seed1_params[key], seed2_params[key]) for key in seed1_params
    )


def test_reported_rmse_matches_model_trained_to_that_epoch(
    odd_dir, odd_trainer, odd_fit
):
    samples = load_samples(odd_dir)
    metrics = to_pandas(odd_fit.errors).set_index("epoch")
    assert sorted(metrics.index) == list(range(7)) and (metrics.n == len(samples)).all()
    for epoch, model in [(2, odd_trainer.fit(3).model()), (6, odd_fit.model())]:
        assert metrics.rmse[epoch] == pytest.approx(
            compute_rmse(collect_model_params(model), samples), abs=1e-12
        )


def test_jointly_trained_variants_match_separately_trained_variants(
    spark, odd_dir, odd_fit
):
    ratings_df = (
        InputTables(spark, odd_dir).samples().withColumn("halved", F.col("rating") / 2)
    )
    ratings_df = ratings_df.withColumn("sparse", F.expr("IF(beer_id = 9, 0, rating)"))
    low_rank_variant = ModelVariant("halved", n_factors=2, reg=0.1)
    joint_fit = Trainer(
        ratings_df, [low_rank_variant, ModelVariant(), ModelVariant("sparse")]
    ).fit(7)
    assert_same_rows(joint_fit.model(1).rows(), odd_fit.model().rows().toArrow())
    standalone_params = collect_model_params(
        Trainer(ratings_df, [low_rank_variant]).fit(7).model()
    )
    for key, params in collect_model_params(joint_fit.model(0)).items():
        np.testing.assert_allclose(params, standalone_params[key], atol=1e-12)
    assert joint_fit.model(2).beers.where("beer_id = 9").isEmpty()


def test_divergence_raises_instead_of_returning_nan_model(spark, odd_dir):
    with pytest.raises(PythonException, match="training diverged"):
        Trainer(InputTables(spark, odd_dir).samples(), rate=50.0).fit(4)


def test_merge_bucket_count_scales_with_variants_and_does_not_affect_model(
    spark, odd_dir, odd_trainer, monkeypatch
):
    multi_variant_trainer = Trainer(
        InputTables(spark, odd_dir).review_cells(), [ModelVariant()] * 16
    )
    assert multi_variant_trainer.merge_buckets(10) > 10 * odd_trainer.merge_buckets(10)
    expected = odd_trainer.fit(1).parameters.toArrow()
    monkeypatch.setattr(odd_trainer, "merge_buckets", lambda: 40)
    assert_same_rows(odd_trainer.fit(1).parameters, expected, tolerance=0)


def test_frequent_reporting_replays_epochs_instead_of_storing_all_snapshots(
    odd_trainer, monkeypatch
):
    snapshot_counts = []
    original_measure = odd_trainer._measure

    def measure_spy(replicas_df, *args):
        snapshot_counts.append(
            replicas_df.agg(F.min(F.size("trail") / F.size("values"))).first()[0]
        )
        return original_measure(replicas_df, *args)

    monkeypatch.setattr(odd_trainer, "_measure", measure_spy)
    replay_errors_df, snapshot_errors_df = (
        odd_trainer.fit(16, merge_every=8, report_every=n).errors for n in (1, 3)
    )
    assert snapshot_counts == [5, 6]
    assert_same_rows(
        replay_errors_df.where("epoch % 3 = 2 OR epoch = 15"),
        snapshot_errors_df.toArrow(),
        1e-12,
    )
