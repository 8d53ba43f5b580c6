"""DuckDB queries for the jobs in :mod:`maltmatch.plans.neighborhood`."""

from maltmatch.plans.inputs_sql import (
    ORDER_BY_SCORE_ID,
    ORDER_BY_SCORE_TEXT_ID,
    CATALOG_CTE,
    CELLS_CTE,
    LINKS_CTE,
    MERGED_CELLS_CTE,
    CUSTOM_WEIGHTED_RATING_EXPR,
    links_sql,
    top_k_links_sql,
    pruned_lists_sql,
    top_n_sql,
    requested_users_sql,
    scores_sql,
)


def _requested_lists_sql(ratings: str) -> str:
    return top_n_sql(
        scores_sql(requested_users_sql(ratings), links_sql(ratings)),
        "user_id",
        ORDER_BY_SCORE_TEXT_ID,
        20,
    )


# Recommendations for the users in ``wanted``, computed per weight setting in ``settings``.
_LISTS_BY_SETTING_CTES = f"""
rerated AS (SELECT setting, user_id, beer_id, {CUSTOM_WEIGHTED_RATING_EXPR} AS rating FROM cells, settings),
histories AS MATERIALIZED (SELECT * FROM rerated SEMI JOIN wanted USING (setting, user_id)),
scores AS {scores_sql("histories", links_sql("rerated", "setting,"), "setting,")},
lists AS MATERIALIZED {top_n_sql("scores", "setting, user_id", ORDER_BY_SCORE_TEXT_ID, 20)}"""

ITEM_ANSWERS = f"""
WITH {CELLS_CTE}, {CATALOG_CTE},
wanted AS (
    SELECT DISTINCT *, concat(w_aroma, w_appearance, w_palate, w_taste) AS setting FROM rec_requests
    WHERE w_aroma IN (1, 2) AND w_appearance IN (1, 2) AND w_palate IN (1, 2)
        AND w_taste IN (1, 2)),
settings AS (SELECT DISTINCT setting, w_aroma, w_appearance, w_palate, w_taste FROM wanted),
{_LISTS_BY_SETTING_CTES}
SELECT request_id, rank, beer_id, beer_name, score
FROM wanted JOIN lists USING (setting, user_id) LEFT JOIN catalog USING (beer_id)"""

NEIGHBORHOOD_SCORES = f"""
WITH {LINKS_CTE}
SELECT user_id, beer_id, score, n_sources, seq IS NOT NULL AS seen
FROM {scores_sql(requested_users_sql("cells"), "links")} LEFT JOIN cells USING (user_id, beer_id)"""

UNSEEN_LISTS = f"""
WITH {LINKS_CTE}, {CATALOG_CTE},
unseen AS (SELECT * FROM {scores_sql("cells", "links")} ANTI JOIN cells USING (user_id, beer_id))
SELECT user_id, rank, beer_id, beer_name, score
FROM {top_n_sql("unseen", "user_id", ORDER_BY_SCORE_TEXT_ID, 20)} LEFT JOIN catalog USING (beer_id)"""

PRUNED_UNSEEN_LISTS = f"""
WITH {CELLS_CTE}, {CATALOG_CTE}
SELECT user_id, rank, beer_id, beer_name, score
FROM {pruned_lists_sql("cells")} LEFT JOIN catalog USING (beer_id)"""

EXPLANATIONS = f"""
WITH {LINKS_CTE},
sources AS (
    SELECT t.user_id, t.rank, t.beer_id, t.score, c.beer_id AS source_beer_id,
        similarity * rating / sum(similarity) OVER (PARTITION BY t.user_id, t.rank) AS contribution
    FROM {_requested_lists_sql("cells")} t JOIN cells c USING (user_id)
        JOIN links l ON l.beer_id = c.beer_id AND l.neighbor_id = t.beer_id)
SELECT user_id, rank, row_number() OVER (PARTITION BY user_id, rank
        ORDER BY round(contribution, 9) DESC, source_beer_id)::INTEGER AS source_rank,
    beer_id, score, source_beer_id, contribution
FROM sources QUALIFY source_rank <= 3"""

PREFERENCE_SENSITIVITY = f"""
WITH {CELLS_CTE},
settings(setting, w_aroma, w_appearance, w_palate, w_taste) AS (
    VALUES ('base', 2, 1, 2, 1), ('aroma', 1, 1, 2, 1), ('appearance', 2, 2, 2, 1),
        ('palate', 2, 1, 1, 1), ('taste', 2, 1, 2, 2)),
wanted AS (SELECT setting, user_id FROM settings, rec_requests),
{_LISTS_BY_SETTING_CTES}
SELECT b.user_id, s.setting AS aspect, count(*)::INTEGER AS n_base, count(k.rank)::INTEGER AS n_kept
FROM lists b JOIN settings s ON b.setting = 'base' AND s.setting <> 'base'
    LEFT JOIN lists k ON k.setting = s.setting AND k.user_id = b.user_id AND k.beer_id = b.beer_id
GROUP BY ALL"""

LIST_CHANGES = f"""
WITH {MERGED_CELLS_CTE},
old_lists AS {_requested_lists_sql("cells")},
new_lists AS {_requested_lists_sql("merged")}
SELECT user_id, beer_id, o.rank AS old_rank, n.rank AS new_rank
FROM old_lists o FULL JOIN new_lists n USING (user_id, beer_id)
WHERE o.rank IS DISTINCT FROM n.rank"""

_WALK_STEP_CTES = ",".join(f"""
mass{step + 1} AS (
    SELECT user_id, beer_id, sum(score) AS score FROM (
        SELECT user_id, neighbor_id AS beer_id, 0.85 * score * share AS score
        FROM mass{step} JOIN moves USING (beer_id)
        UNION ALL SELECT user_id, beer_id, 0.15 * score FROM mass0)
    GROUP BY ALL)""" for step in range(5))

WALK_LISTS = f"""
WITH {LINKS_CTE},
moves AS (
    SELECT beer_id, neighbor_id, similarity / sum(similarity) OVER (PARTITION BY beer_id) AS share
    FROM {top_k_links_sql("links", 10, "support >= 3 AND similarity > 0")}),
mass0 AS (
    SELECT user_id, beer_id, 1 / count(*) OVER (PARTITION BY user_id) AS score
    FROM {requested_users_sql("cells")}),
{_WALK_STEP_CTES},
unseen AS (SELECT * FROM mass5 ANTI JOIN cells USING (user_id, beer_id) WHERE score > 0)
SELECT user_id, rank, beer_id, score FROM {top_n_sql("unseen", "user_id", ORDER_BY_SCORE_ID, 20)}"""

PEER_LISTS = f"""
WITH {CELLS_CTE}, {CATALOG_CTE},
alike AS (
    SELECT a.user_id, b.user_id AS peer_id, sum(a.rating * b.rating)
        / nullif(sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating)), 0) AS similarity
    FROM {requested_users_sql("cells")} a JOIN cells b USING (beer_id) WHERE a.user_id <> b.user_id
    GROUP BY ALL HAVING count(*) >= 3 AND similarity > 0),
peers AS {top_n_sql("alike", "user_id", "round(similarity, 9) DESC, peer_id", 30)},
scores AS (
    SELECT p.user_id, beer_id, sum(similarity * rating) / sum(similarity) AS score,
        count(*) AS n_peers
    FROM peers p JOIN cells c ON c.user_id = p.peer_id GROUP BY ALL),
unseen AS (SELECT * FROM scores ANTI JOIN cells USING (user_id, beer_id))
SELECT user_id, rank, beer_id, beer_name, score, n_peers
FROM {top_n_sql("unseen", "user_id", ORDER_BY_SCORE_TEXT_ID, 20)} LEFT JOIN catalog USING (beer_id)"""
