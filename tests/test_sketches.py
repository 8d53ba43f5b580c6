import numpy as np

from maltmatch.operators.sketches import estimate_distinct_raters
from maltmatch.plans import estimates
from tests.helpers import assert_same_rows, load_rating_cells, run_sql

USER_BEER_PAIRS_SQL = "SELECT user_id, beer_id FROM beer_ratings WHERE user_id NOT NULL AND beer_id NOT NULL"


def test_small_rater_counts_are_exact(spark, data_dir):
    expected_sql = f"""
        WITH tried AS ({USER_BEER_PAIRS_SQL})
        SELECT beer_id, count(*) AS n_rows, count(DISTINCT user_id) AS approx_raters,
            (SELECT count(DISTINCT user_id) FROM tried) AS approx_all_raters
        FROM tried GROUP BY beer_id"""
    assert_same_rows(
        estimates.approx_distinct_raters(spark, data_dir),
        run_sql(data_dir, expected_sql),
    )


def test_large_rater_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr("id AS user_id", "id % 3 AS beer_id")
    baseline_df = estimate_distinct_raters(df).drop("n_rows")
    for row in baseline_df.collect():
        assert abs(row.approx_raters / 100_000 - 1) < 0.05
        assert abs(row.approx_all_raters / 300_000 - 1) < 0.05
    duplicated_df = df.filter("user_id % 7 = 0").union(df).repartition(3)
    assert_same_rows(
        estimate_distinct_raters(duplicated_df).drop("n_rows"), baseline_df.toArrow()
    )


def test_quantiles_are_observed_ratings_within_rank_tolerance(spark, data_dir):
    ratings = load_rating_cells(data_dir).groupby("beer_id").rating.apply(np.sort)
    rows = estimates.approx_rating_quantiles(spark, data_dir).collect()
    assert len(rows) == len(ratings)
    for row in rows:
        assert row.n == len(ratings[row.beer_id]) and row.p10 <= row.p50 <= row.p90
        for name, quantile in estimates.QUANTILES.items():
            ranks = np.flatnonzero(ratings[row.beer_id] == row[name]) + 1
            assert abs(ranks - quantile * row.n).min() <= 0.01 * row.n + 1


def test_pruning_rare_beers_preserves_all_frequent_pairs(spark, data_dir):
    expected_sql = f"""
        WITH tried AS (SELECT DISTINCT * FROM ({USER_BEER_PAIRS_SQL}))
        SELECT a.beer_id AS beer_a, b.beer_id AS beer_b, count(*) AS approx_support
        FROM tried a JOIN tried b USING (user_id) WHERE a.beer_id < b.beer_id
        GROUP BY ALL HAVING count(*) >= 0.004 * (SELECT count(DISTINCT user_id) FROM tried)"""
    assert_same_rows(
        estimates.approx_frequent_pairs(spark, data_dir),
        run_sql(data_dir, expected_sql),
    )
