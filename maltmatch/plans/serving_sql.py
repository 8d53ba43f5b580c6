"""DuckDB queries for the jobs in :mod:`maltmatch.plans.serving`."""

from maltmatch.plans.inputs_sql import (
    ORDER_BY_SCORE_ID,
    PREDICTION_EXPR,
    PREDICTIONS_CTE,
    REVIEWS_CTE,
    top_n_sql,
)

_TOP_N_CTES = f"{PREDICTIONS_CTE}, lists AS {top_n_sql('predictions', 'profile_name', ORDER_BY_SCORE_ID, 10)}"

PREDICTED_RATINGS = f"""
WITH {REVIEWS_CTE}
SELECT profile_name, beer_id, {PREDICTION_EXPR} AS prediction
FROM (SELECT DISTINCT profile_name, beer_id FROM reviews)
    JOIN user_factors p USING (profile_name) JOIN beer_factors q USING (beer_id)"""

COMPLETED_MATRIX = f"""
WITH {PREDICTIONS_CTE}
SELECT profile_name, beer_id, score AS prediction
FROM predictions SEMI JOIN rec_requests USING (profile_name)"""

RECONSTRUCTION_ERROR = f"""
WITH {REVIEWS_CTE},
errors AS (
    SELECT rating - ({PREDICTION_EXPR}) AS e
    FROM review_cells LEFT JOIN user_factors p USING (profile_name)
        LEFT JOIN beer_factors q USING (beer_id)
    WHERE rating <> 0)
SELECT count(e) AS n, count(*) - n AS n_unscored, sqrt(sum(e * e)) AS l2_error,
    l2_error / sqrt(n) AS rmse
FROM errors"""

FACTOR_LISTS = f"""
WITH {REVIEWS_CTE}, {_TOP_N_CTES}
SELECT profile_name, rank, beer_id, beer_name, score
FROM lists LEFT JOIN review_names USING (beer_id)"""

AUDIENCES = f"""
WITH {REVIEWS_CTE}, {PREDICTIONS_CTE},
unseen AS (SELECT * FROM predictions ANTI JOIN reviews USING (profile_name, beer_id))
SELECT beer_id, rank, profile_name, score
FROM {top_n_sql("unseen", "beer_id", "round(score, 9) DESC, profile_name", 10)}"""

EXPOSURE = f"""
WITH {REVIEWS_CTE}, {_TOP_N_CTES},
reviewed AS (SELECT DISTINCT profile_name, beer_id FROM reviews WHERE profile_name IS NOT NULL)
SELECT beer_id,
    (SELECT count(*) FROM lists l WHERE l.beer_id = b.beer_id) AS n_lists,
    (SELECT avg(rank) FROM lists l WHERE l.beer_id = b.beer_id) AS mean_rank,
    (SELECT count(*) FROM reviewed r WHERE r.beer_id = b.beer_id) AS n_profiles,
    (SELECT count(*) FROM lists l JOIN reviewed USING (profile_name, beer_id)
        WHERE l.beer_id = b.beer_id) AS n_already
FROM beer_factors b"""
