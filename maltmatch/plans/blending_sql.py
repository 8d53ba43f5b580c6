"""DuckDB reference queries for the non-approximate jobs in :mod:`maltmatch.plans.blending`."""

from maltmatch.plans.inputs_sql import (
    ORDER_BY_SCORE_TEXT_ID,
    CATALOG_CTE,
    CELLS_CTE,
    LINKS_CTE,
    PREDICTIONS_CTE,
    top_n_sql,
    requested_users_sql,
    scores_sql,
)

HYBRID_LISTS = f"""
WITH {LINKS_CTE}, {PREDICTIONS_CTE},
by_factors AS (SELECT * FROM {requested_users_sql("reviewers")} JOIN predictions USING (profile_name)),
blended AS (
    SELECT user_id, beer_id, i.score AS item_score, f.score AS factor_score,
        list_avg([i.score, f.score]) AS score
    FROM {scores_sql(requested_users_sql("cells"), "links")} i
        FULL JOIN by_factors f USING (user_id, beer_id)),
unseen AS (SELECT * FROM blended ANTI JOIN cells USING (user_id, beer_id))
SELECT user_id, rank, beer_id, item_score, factor_score, score
FROM {top_n_sql("unseen", "user_id", ORDER_BY_SCORE_TEXT_ID, 20)}"""

COLD_START_LISTS = f"""
WITH {CELLS_CTE}, {CATALOG_CTE},
chart AS (
    SELECT beer_id, (sum(rating) + 10 * (SELECT avg(rating) FROM cells)) / (count(*) + 10) AS score
    FROM cells GROUP BY beer_id),
cold AS (
    SELECT user_id FROM reviewers LEFT JOIN cells USING (user_id)
    GROUP BY user_id HAVING count(beer_id) < 2),
unseen AS (SELECT * FROM (FROM cold, chart) ANTI JOIN cells USING (user_id, beer_id))
SELECT user_id, rank, beer_id, beer_name, score
FROM {top_n_sql("unseen", "user_id", ORDER_BY_SCORE_TEXT_ID, 20)} LEFT JOIN catalog USING (beer_id)"""
