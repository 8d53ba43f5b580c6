import numpy as np
import pyarrow as pa
import pytest

from maltmatch.functions.scores import AspectWeights
from maltmatch.operators.link_product import Tile, map_product
from maltmatch.operators.neighborhood import (
    compute_all_scores,
    compute_top_n_blended_scores,
    compute_top_n_scores,
)
from maltmatch.plans import blending_sql, neighborhood_sql
from maltmatch.plans.ingest import load_ratings, merge_new_ratings
from maltmatch.plans.inputs import InputTables
from maltmatch.plans.neighborhood import (
    build_all_links,
    recommend,
    recommend_from_files,
    refresh_recommendations,
    get_requested_histories,
)
from maltmatch.sources.tables import OutputDirectory
from maltmatch.workspace import materialize
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    run_sql,
    override_spark_conf,
    to_pandas,
)

# User 3 rates a pair in reverse order, user 5 has a single rating, and user 6 rates one beer twice.
RATINGS_CSV = """\
5,4,3,4,5,1,10
3,3,3,3,3,1,20
4,4,4,4,4,1,9
2,2,2,2,2,2,10
5,5,5,5,5,2,20
4,4,4,4,4,3,20
1,1,1,1,1,3,10
3,3,3,3,3,4,10
2,2,2,2,2,4,9
4.5,4.5,4.5,4.5,4.5,5,10
2,2,2,2,2,6,30
4,4,4,4,4,6,30
5,5,5,5,5,7,9
1,1,1,1,1,7,20
"""
CATALOG_CSV = '9,Harbour Pale\n20,"Stout, Oak Aged"\n'

# Expected recommendations as {user_id: {beer_id: score}}, in rank order.
EXPECTED_ALL_PAIRS = {
    "1": {"20": 4.121019, "9": 3.675955, "10": 3.556541},
    "2": {"10": 5, "9": 3.377708, "20": 2},
    "3": {"10": 4, "9": 2.377708, "20": 1},
    "4": {"9": 3, "20": 2.484076, "10": 2},
    "5": {"9": 4.5, "20": 4.5},
    "7": {"20": 5, "10": 3.226163, "9": 1},
}
EXPECTED_FIRST_PAIR_ONLY = {
    "1": {"9": 4.25, "20": 4.113436, "10": 3},
    "2": {"10": 5, "9": 2, "20": 2},
    "3": {"10": 4, "9": 1, "20": 1},
    "4": {"9": 3, "20": 2.453744},
    "5": {"9": 4.5, "20": 4.5},
    "7": {"20": 5, "10": 1},
}


@pytest.fixture
def files(tmp_path) -> list[str]:
    (tmp_path / "ratings.csv").write_text(RATINGS_CSV)
    (tmp_path / "catalog.csv").write_text(CATALOG_CSV)
    return [str(tmp_path / name) for name in ("ratings.csv", "catalog.csv")]


@pytest.fixture(scope="module")
def graph(spark, odd_dir):
    inputs = InputTables(spark, odd_dir)
    cells_df = materialize(inputs.cells())
    return get_requested_histories(cells_df, inputs), build_all_links(cells_df)


def test_recommend_from_files_overwrites_output_in_both_pairing_modes(
    spark, files, tmp_path
):
    beer_names = {"9": "Harbour Pale", "20": "Stout, Oak Aged"}
    output = OutputDirectory(spark, str(tmp_path / "out"))
    cases = [
        (False, EXPECTED_ALL_PAIRS, "5", 'Harbour Pale,4.5\n"Stout, Oak Aged",4.5\n'),
        (True, EXPECTED_FIRST_PAIR_ONLY, "stranger", ""),
    ]
    for first_pair_only, expected_recs, export_user, expected_csv in cases:
        recommend_from_files(
            spark,
            *files,
            export_user,
            out_dir=output.folder,
            first_pair_only=first_pair_only,
        )
        expected = [
            (user, rank, beer, beer_names.get(beer), score)
            for user, scores in expected_recs.items()
            for rank, (beer, score) in enumerate(scores.items(), 1)
        ]
        assert_same_rows(output.table("item_lists").read(), expected, tolerance=1e-6)
        assert (tmp_path / "out" / "item_list.csv").read_text() == expected_csv


def test_recommend_applies_user_filter_weights_and_exclude_seen(spark, files):
    overall_only_weights = AspectWeights(aroma=0, appearance=0, palate=0, taste=0)
    ratings_df = load_ratings(spark, files[0]).where(
        "user_id = 1 AND beer_id = 10 OR user_id = 2"
    )
    recs_df = recommend(
        ratings_df, overall_only_weights, users=["1", "stranger"], exclude_seen=True
    )
    assert_same_rows(recs_df, [("1", "20", 5.0, 1)])


def test_beer_with_zero_similarity_sum_is_not_scored(spark):
    histories_df = spark.sql(
        "VALUES (1, 1, 4D), (1, 2, 2D) AS t(user_id, beer_id, rating)"
    )
    links_df = spark.sql(
        "VALUES (1, 7, 0D), (1, 8, 1D), (2, 8, -1D), (1, 9, 0D), (2, 9, 0.5D)"
        " AS t(beer_id, neighbor_id, similarity)"
    )
    assert_same_rows(
        compute_all_scores(histories_df, links_df), [(1, 9, 2.0, 2, False)]
    )


def test_scores_stay_within_user_rating_range_for_non_negative_ratings(spark, odd_dir):
    cells_df = materialize(InputTables(spark, odd_dir).cells().where("rating >= 0"))
    links_df = build_all_links(cells_df)
    assert to_pandas(links_df).similarity.between(0, 1 + 1e-12).all()
    rating_ranges = (
        to_pandas(cells_df).groupby("user_id").rating.agg(lowest="min", highest="max")
    )
    scores = to_pandas(compute_all_scores(cells_df, links_df)).join(
        rating_ranges, "user_id"
    )
    assert (
        len(scores)
        and scores.score.between(scores.lowest - 1e-9, scores.highest + 1e-9).all()
    )


def test_results_do_not_depend_on_tile_size_or_broadcasts(spark, odd_dir, graph):
    inputs = InputTables(spark, odd_dir)
    profiles_df = inputs.table("reviewers").join(
        inputs.requests(), "user_id", "left_semi"
    )
    baseline_recs = compute_top_n_scores(*graph, 20).toArrow()
    with override_spark_conf(spark, NO_BROADCAST_CONF):
        assert_same_rows(compute_top_n_scores(*graph, 20, tile_rows=400), baseline_recs)
        assert_same_rows(
            compute_all_scores(*graph, tile_rows=400),
            run_sql(odd_dir, neighborhood_sql.NEIGHBORHOOD_SCORES),
        )
        blended_df = compute_top_n_blended_scores(
            *graph, profiles_df, inputs.stored_model(), 20, tile_rows=400
        )
        expected = run_sql(odd_dir, blending_sql.HYBRID_LISTS)
        assert_same_rows(blended_df.select(expected.column_names), expected)


@pytest.mark.parametrize("exclude_seen", [False, True])
def test_sparse_scoring_matches_dense_scoring(graph, exclude_seen):
    dense_recs = compute_top_n_scores(*graph, 20, exclude_seen=exclude_seen).toArrow()
    sparse_recs = compute_top_n_scores(
        *graph, 20, exclude_seen=exclude_seen, sparse=True, tile_rows=400
    )
    assert_same_rows(sparse_recs, dense_recs)


@pytest.mark.parametrize("dense_entries", [1, 100, 10**6])
def test_tile_multiply_matches_dense_matrix_product(dense_entries):
    rng = np.random.default_rng(1)
    ratings = rng.random((15, 25)) * (rng.random((15, 25)) < 0.3)
    similarity = rng.random((25, 25)) * (rng.random((25, 25)) < 0.4)
    histories, links = (
        pa.table([*np.nonzero(matrix), matrix[matrix != 0]], names=names)
        for matrix, names in [
            (ratings, ["user_id", "beer_id", "rating"]),
            (similarity, ["beer_id", "neighbor_id", "similarity"]),
        ]
    )
    tile = Tile(histories, links)
    product = np.zeros((15, 25))
    seen = np.zeros((15, 25), bool)
    for batch in tile.multiply(dense_entries=dense_entries):
        users = histories["user_id"].to_numpy()[batch.owners]
        product[np.ix_(users, batch.targets)] += batch.weighted
        seen[users[batch.seen[0]], batch.targets[batch.seen[1]]] = True
    np.testing.assert_allclose(product, ratings @ similarity)
    assert (seen == (ratings != 0)).all()


def test_refresh_matches_full_recompute_and_is_idempotent(spark, odd_dir):
    output = OutputDirectory(spark)
    assert not refresh_recommendations(spark, odd_dir, output.folder).isEmpty()
    assert refresh_recommendations(spark, odd_dir, output.folder).isEmpty()
    cells_df = materialize(merge_new_ratings(spark, odd_dir))
    recomputed_df = compute_top_n_scores(
        get_requested_histories(cells_df, InputTables(spark, odd_dir)),
        build_all_links(cells_df),
        20,
    )
    assert_same_rows(
        output.table("requested_lists").read(), recomputed_df.drop("score").toArrow()
    )


def test_tiles_hold_fewer_users_when_links_are_few(spark):
    histories_df = spark.range(16_000).selectExpr(
        "id AS user_id", "1L AS beer_id", "3D AS rating"
    )
    links_df = spark.sql("SELECT 1L AS beer_id, 2L AS neighbor_id, 1D AS similarity")
    tile_sizes_df = map_product(
        histories_df,
        links_df,
        lambda histories, _: [[0], [0], [len(histories)]],
        "n long",
        1,
        4000,
    )
    sizes = [row.n for row in tile_sizes_df.collect()]
    assert sum(sizes) == 16_000 and max(sizes) < 1000
