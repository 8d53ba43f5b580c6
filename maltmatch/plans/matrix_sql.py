"""DuckDB queries for the jobs in :mod:`maltmatch.plans.matrix`."""

from maltmatch.plans.inputs_sql import CELLS_CTE, REVIEWS_CTE

WEIGHTED_RATINGS = f"WITH {CELLS_CTE} SELECT seq, user_id, beer_id, rating FROM ratings"

BLENDED_RATINGS = f"""
WITH {REVIEWS_CTE}
SELECT seq, profile_name, beer_id, rating AS rating_as_written,
    overall / 2 + (2 * aroma + 2 * palate + taste + 2 * appearance) / 14 AS rating_full
FROM rated_reviews"""

ACTIVE_USER_RATINGS = f"""
WITH {CELLS_CTE}
SELECT seq, user_id, beer_id, rating, count(*) OVER (PARTITION BY user_id) AS n_ratings
FROM ratings QUALIFY n_ratings >= 2"""

USER_HISTORIES = f"""
WITH {CELLS_CTE}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq)::INTEGER AS position,
    beer_id, rating, count(*) OVER (PARTITION BY user_id) AS n_ratings, n_ratings >= 2 AS active
FROM ratings"""

ENCODED_MATRIX = f"""
WITH {REVIEWS_CTE}
SELECT dense_rank() OVER (ORDER BY profile_name) - 1 AS profile_code,
    dense_rank() OVER (ORDER BY beer_id) - 1 AS beer_code, profile_name, beer_id, rating
FROM review_cells QUALIFY rating > 0"""

MATRIX_SUMMARY = f"""
WITH {REVIEWS_CTE}
SELECT count(DISTINCT profile_name) AS n_profiles, count(DISTINCT beer_id) AS n_beers,
    count(*) AS n_cells, count(*) FILTER (rating > 0) AS n_samples,
    avg(rating) FILTER (rating <> 0) AS mean_rating,
    n_samples / nullif(n_profiles * n_beers, 0) AS density
FROM review_cells"""
