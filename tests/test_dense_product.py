import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from maltmatch.operators.catalog import format_ranked_lists
from maltmatch.operators.factor_model import FactorModel
from maltmatch.operators.neighborhood import (
    compute_top_n_blended_scores,
    compute_top_n_scores,
    compute_candidate_sums,
)
from maltmatch.workspace import materialize
from tests.helpers import (
    SMALL_BATCH_CONF,
    NO_BROADCAST_CONF,
    Traffic,
    assert_same_rows,
    get_executed_plan,
    override_spark_conf,
)

N_USERS, N_BEERS = 200, 40
_rng = np.random.default_rng(2)
RATINGS = (
    _rng.integers(1, 6, (N_USERS, N_BEERS))
    * (_rng.random((N_USERS, N_BEERS)) < 0.5)
    / 1
)
SIMILARITY = _rng.random((N_BEERS, N_BEERS)) * (_rng.random((N_BEERS, N_BEERS)) < 0.9)
N_CELLS = np.count_nonzero(RATINGS)
N_LINKS = np.count_nonzero(SIMILARITY)


def entries(spark, matrix: np.ndarray, *names: str):
    coo_table = pa.table([*np.nonzero(matrix), matrix[matrix != 0]], names=names)
    return materialize(spark.createDataFrame(coo_table))


@pytest.fixture(scope="module")
def histories(spark):
    return entries(spark, RATINGS, "user_id", "beer_id", "rating")


@pytest.fixture(scope="module")
def links(spark):
    return entries(spark, SIMILARITY, "beer_id", "neighbor_id", "similarity")


@pytest.mark.parametrize("tile_rows", [250, 1_000_000])
def test_candidate_sums_avoid_row_explosion(spark, histories, links, tile_rows):
    candidates_df = spark.range(N_USERS + 1).selectExpr(
        "id AS user_id", f"sequence(0L, {N_BEERS}) beers"
    )
    array_links_df = links.withColumn("similarity", F.array("similarity", F.lit(1.0)))
    weighted_sums = np.pad(RATINGS @ SIMILARITY, (0, 1))
    counts = np.pad(np.sign(RATINGS) @ np.sign(SIMILARITY), (0, 1))
    with override_spark_conf(spark, NO_BROADCAST_CONF | SMALL_BATCH_CONF):
        sums_df = compute_candidate_sums(
            candidates_df, histories, array_links_df, 2, tile_rows
        )
        sums_df = sums_df.selectExpr(
            "user_id", "beer_id", "weighted[0] AS total", "divisor[1] AS n"
        )
        assert_same_rows(
            sums_df,
            [
                (*idx, weighted_sums[idx], counts[idx])
                for idx in np.ndindex(counts.shape)
            ],
        )
        assert Traffic.of(sums_df).peak < 3 * N_CELLS


def test_links_are_shuffled_once_regardless_of_tile_count(histories, links):
    recs_df = compute_top_n_scores(
        histories, links, 20, exclude_seen=True, tile_rows=400
    )
    assert sum(Traffic.of(recs_df).shuffles) < 1.1 * (N_CELLS + N_LINKS)


def reference_recommendations(similarity: np.ndarray, n: int) -> list[tuple]:
    scores = RATINGS @ similarity / (np.sign(RATINGS) @ similarity)
    return [
        (user, beer, scores[user, beer], rank)
        for user, beers in enumerate(np.argsort(-scores)[:, :n].tolist())
        for rank, beer in enumerate(beers, 1)
    ]


def test_single_block_with_string_ids_is_ranked_without_window(histories, links):
    string_id_dfs = [
        df.withColumns({name: F.col(name).cast("string") for name in df.columns[:2]})
        for df in (histories, links)
    ]
    recs_df = compute_top_n_scores(*string_id_dfs, 5)
    assert "Window" not in get_executed_plan(recs_df)
    expected = [
        (str(user), str(beer), *rest)
        for user, beer, *rest in reference_recommendations(SIMILARITY, 5)
    ]
    assert_same_rows(recs_df, expected)


def test_blended_scores_are_computed_without_cogroup(spark, histories, links):
    profiles_df = spark.range(N_USERS).selectExpr(
        "id AS user_id", "string(id) AS profile_name"
    )
    user_factors_df = profiles_df.selectExpr(
        "profile_name", "0D AS bias", "array(user_id / 1e3) AS factors"
    )
    beer_factors_df = spark.range(N_BEERS).selectExpr(
        "id AS beer_id", "0D AS bias", "array(id / 1) factors"
    )
    recs_df = compute_top_n_blended_scores(
        histories,
        links,
        profiles_df,
        FactorModel(3.0, user_factors_df, beer_factors_df, 1),
        1,
    )
    assert "CoGroup" not in get_executed_plan(recs_df)
    item_based_scores = RATINGS @ SIMILARITY / (np.sign(RATINGS) @ SIMILARITY)
    scores = (
        item_based_scores + 3 + np.outer(range(N_USERS), range(N_BEERS)) / 1e3
    ) / 2
    expected = list(enumerate((scores * (RATINGS == 0)).max(axis=1)))
    assert_same_rows(recs_df.select("user_id", "score"), expected)


@pytest.mark.parametrize("tile_rows", [150, 1_000_000])
def test_formatted_lists_are_ordered_without_extra_sort(
    spark, histories, links, tile_rows
):
    catalog_df = spark.range(1, N_BEERS).selectExpr(
        "id AS beer_id", "string(id) AS beer_name"
    )
    with override_spark_conf(spark, NO_BROADCAST_CONF):
        ranked_df = compute_top_n_scores(histories, links, 3, tile_rows=tile_rows)
        formatted_df = format_ranked_lists(
            ranked_df, catalog_df, "user_id", in_order=True
        )
        assert get_executed_plan(formatted_df).count("Sort [") == get_executed_plan(
            ranked_df
        ).count("Sort [")
        rows = formatted_df.select(
            F.spark_partition_id(), "user_id", "rank", "beer_name"
        ).collect()
    assert rows == sorted(rows)
    expected = [
        (u, rank, str(b) if b else None)
        for u, b, _, rank in reference_recommendations(SIMILARITY, 3)
    ]
    assert sorted(row[1:] for row in rows) == expected


@pytest.mark.parametrize(
    ("weakest", "sparse"), [(0, False), (0.93, False), (0.93, True)]
)
def test_top_n_merge_bounds_partition_size(histories, links, weakest, sparse):
    links = links.filter(F.col("similarity") > weakest)
    histories = histories.filter("(user_id + beer_id) % 8 = 0")
    recs_df = compute_top_n_scores(histories, links, 10, sparse=sparse, tile_rows=150)
    actual = recs_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert np.bincount(actual["task"]).max() <= 150
    assert_same_rows(
        compute_top_n_scores(histories, links, 10), actual.drop_columns("task")
    )


def build_wide_graph(spark, n_users: int, n_beers: int = 320):
    """Return histories (20 beers per user), all-pairs links and the expected score matrix."""
    rng = np.random.default_rng(3)
    rated_mask = rng.random((n_users, n_beers)).argsort(axis=1) < 20
    ratings = rng.integers(1, 6, rated_mask.shape) * rated_mask / 1
    similarity = rng.random((n_beers,) * 2)
    return (
        entries(spark, ratings, "user_id", "beer_id", "rating"),
        entries(spark, similarity, "beer_id", "neighbor_id", "similarity"),
        ratings @ similarity / (rated_mask @ similarity),
    )


@pytest.fixture(scope="module")
def few_users(spark):
    return build_wide_graph(spark, 80)
