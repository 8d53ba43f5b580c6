import itertools
import re

import pytest
from pyspark.sql import functions as F

from maltmatch.operators.incremental import SimilarityStore, build_similarity_table
from maltmatch.operators.similarity import (
    center_by_user,
    generate_corated_pairs,
    cosine_similarity,
    group_pair_ratings,
    build_history_tiles,
    compute_pair_similarity,
    with_pair_support,
)
from maltmatch.plans import similarity_sql
from maltmatch.plans.ingest import merge_new_ratings
from maltmatch.plans.inputs import InputTables
from maltmatch.sources.tables import OutputDirectory, Table
from maltmatch.workspace import materialize
from tests.helpers import (
    Traffic,
    assert_same_rows,
    check_write_plans,
    get_executed_plan,
    run_sql,
    to_pandas,
)


def cells(spark, rows):
    return spark.createDataFrame(rows, "user_id long, beer_id long, rating double")


def test_cosine_uses_common_raters_only_and_is_zero_for_zero_norm(spark):
    rows = [
        (1, 1, 3.0),
        (1, 2, 4.0),
        (2, 1, 4.0),
        (2, 2, 3.0),
        (3, 1, 5.0),
        (3, 3, 0.0),
    ]
    assert_same_rows(
        cosine_similarity(cells(spark, rows)), [(1, 2, 24 / 25, 2), (1, 3, 0.0, 1)]
    )


def test_skewed_user_pairs_are_complete_and_spread_across_partitions(spark):
    history_df = spark.range(600).selectExpr(
        "1L AS user_id", "id AS beer_id", "1D AS rating"
    )
    # Materialize first, or Catalyst would constant-fold user_id out of the join key.
    with check_write_plans() as plans:
        pairs_df = generate_corated_pairs(materialize(history_df), history_slice=16)
    # Before the join, only partial counts are shuffled by user_id alone.
    assert (
        "Window" not in "".join([*plans, get_executed_plan(pairs_df)])
        and "partial_count" in plans[-1]
    )
    assert not re.search(
        r"hashpartitioning\(user_id#\w+, \d+\)", get_executed_plan(pairs_df)
    )
    actual = to_pandas(pairs_df.withColumn("task", F.spark_partition_id()))
    assert sorted(zip(actual.beer_a, actual.beer_b)) == list(
        itertools.combinations(range(600), 2)
    )
    assert actual.task.value_counts().max() < len(actual) / 3


def test_short_histories_are_shuffled_once_and_only_long_histories_are_sliced(spark):
    short_histories = [(user, beer, 1.0) for user in range(50) for beer in range(10)]
    assert Traffic.of(
        generate_corated_pairs(materialize(cells(spark, short_histories)))
    ) == (50 * 45, [500])
    skewed_df = materialize(
        cells(spark, short_histories + [(99, beer, 1.0) for beer in range(400)])
    )
    tiles = to_pandas(build_history_tiles(skewed_df, ["beer_id"], history_slice=40))
    assert tiles.user_id.value_counts().to_dict() == {
        **dict.fromkeys(range(50), 1),
        99: 55,
    }
    assert tiles.cells.map(len).max() < 3 * 40


def test_splitting_popular_pairs_preserves_support(spark, odd_dir):
    grouped_df = materialize(
        group_pair_ratings(InputTables(spark, odd_dir).cells(), part_raters=8)
    )
    assert set(to_pandas(grouped_df).parts > 1) == {False, True}
    assert_same_rows(
        with_pair_support(grouped_df), run_sql(odd_dir, similarity_sql.PAIR_RATINGS)
    )


def test_pairs_involving_marked_cells_are_generated_once(spark):
    history_df = spark.range(30).selectExpr(
        "1L AS user_id", "id AS beer_id", "double(id) AS rating", "id % 4 = 1 AS marked"
    )
    pairs = itertools.combinations(range(30), 2)
    assert_same_rows(
        generate_corated_pairs(history_df, involving="marked", history_slice=3),
        [(1, a, b, a, b) for a, b in pairs if 1 in (a % 4, b % 4)],
    )


def test_mean_centering_removes_user_bias(spark):
    rows = [
        (user, beer, float((user * beer) % 5)) for user in range(5) for beer in range(4)
    ]
    biased_rows = [
        (user, beer, rating + 2 * (user == 3)) for user, beer, rating in rows
    ]
    baseline_df, biased_df = (
        compute_pair_similarity(generate_corated_pairs(center_by_user(cells(spark, x))))
        for x in (rows, biased_rows)
    )
    assert_same_rows(biased_df, baseline_df.toArrow())


def test_incremental_updates_do_not_accumulate_rounding_error(spark):
    unchanged_rows = [(1, 1, 3.3), (1, 2, 1.1), (1, 3, 0.0), (2, 2, 4.7), (3, 1, 0.7)]
    store = SimilarityStore(OutputDirectory(spark))
    store.build(cells(spark, [*unchanged_rows, (2, 1, 1e20), (2, 3, 0.1), (3, 3, 0.3)]))
    changes = [(2, 1, 2.0), (2, 3, 0.0), (3, 3, 0.0)]
    store.apply(cells(spark, changes), progress=1)
    assert_same_rows(
        store.pairs.read(),
        build_similarity_table(cells(spark, unchanged_rows + changes)).toArrow(),
    )


def test_retry_after_failure_between_commits_is_idempotent(spark, monkeypatch):
    initial_rows = [(1, 1, 3.0), (1, 2, 4.0), (2, 1, 5.0)]
    changes = [(2, 2, 1.0)]
    store = SimilarityStore(OutputDirectory(spark))
    store.build(cells(spark, initial_rows))

    def failing_upsert(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(store.cells, "upsert", failing_upsert)
    with pytest.raises(InterruptedError):
        store.apply(cells(spark, changes), progress=1)
    store.cells = Table(spark, store.cells.path)
    [updated_pair] = store.apply(cells(spark, changes), progress=1).collect()
    assert (updated_pair.old_support, updated_pair.support) == (1, 2)
    assert_same_rows(
        store.pairs.read(),
        build_similarity_table(cells(spark, initial_rows + changes)).toArrow(),
    )
