"""DuckDB reference queries for the non-approximate jobs in :mod:`maltmatch.plans.evaluation`."""

from maltmatch.plans.inputs_sql import (
    CELLS_CTE,
    REVIEWS_CTE,
    latest_records_sql,
    links_sql,
    pruned_lists_sql,
)

_HOLDOUT_SPLIT_CTES = f"""{CELLS_CTE},
hidden AS (
    SELECT * FROM cells WINDOW own AS (PARTITION BY user_id)
    QUALIFY seq = max(seq) OVER own AND count(*) OVER own >= 2),
known AS (SELECT * FROM cells ANTI JOIN hidden USING (seq))"""

HOLDOUT_ERROR = f"""
WITH {_HOLDOUT_SPLIT_CTES},
scored AS (
    SELECT h.rating, sum(similarity * k.rating) / sum(similarity) AS score
    FROM hidden h JOIN known k USING (user_id)
        JOIN {links_sql("known")} l ON l.beer_id = k.beer_id AND l.neighbor_id = h.beer_id
    GROUP BY user_id, h.rating HAVING sum(similarity) <> 0)
SELECT (SELECT count(*) FROM hidden) AS n_held, count(*) AS n_scored,
    sqrt(avg((rating - score) ** 2)) AS rmse, avg(abs(rating - score)) AS mae,
    sqrt(avg((rating - (SELECT avg(rating) FROM known)) ** 2)) AS baseline_rmse
FROM scored"""

HOLDOUT_HIT_RATE = f"""
WITH {_HOLDOUT_SPLIT_CTES},
found AS (SELECT rank FROM hidden JOIN {pruned_lists_sql("known")} USING (user_id, beer_id)),
totals AS (
    SELECT k, (SELECT count(*) FROM hidden) AS n_users, count(rank) AS hits,
        coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (VALUES (1), (5), (10), (20)) cutoffs(k) LEFT JOIN found ON rank <= k GROUP BY k)
SELECT k, n_users, hits, hits / nullif(n_users, 0) AS hit_rate, gain / nullif(n_users, 0) AS ndcg
FROM totals"""

# Covers the whole backtest except the factor model scores, which cannot be reproduced in SQL.
BACKTEST_ITEM_SCORES = f"""
WITH {REVIEWS_CTE},
timed AS (
    SELECT seq, profile_name AS user_id, beer_id, rating,
        date_trunc('quarter', review_time)::DATE AS period
    FROM rated_reviews WHERE review_time IS NOT NULL),
earlier AS (
    SELECT t.* REPLACE (q.period AS period)
    FROM (SELECT DISTINCT period FROM timed) q JOIN timed t ON t.period < q.period),
known AS MATERIALIZED (SELECT * FROM {latest_records_sql("earlier", "period, user_id")} WHERE rating > 0),
tested AS MATERIALIZED (
    SELECT * FROM {latest_records_sql("timed", "period, user_id")}
        SEMI JOIN known a USING (period, user_id) SEMI JOIN known b USING (period, beer_id)
        ANTI JOIN known c USING (period, user_id, beer_id)
    WHERE rating > 0),
scores AS (
    SELECT t.period, t.user_id, t.beer_id,
        sum(similarity * k.rating) / sum(similarity) AS item_score
    FROM tested t JOIN known k USING (period, user_id) JOIN {links_sql("known", "period,")} l
        ON l.period = t.period AND l.beer_id = k.beer_id AND l.neighbor_id = t.beer_id
    GROUP BY ALL)
SELECT period AS quarter_start, user_id AS profile_name, beer_id, rating, baseline, item_score
FROM tested JOIN (SELECT period, avg(rating) AS baseline FROM known GROUP BY ALL) USING (period)
    LEFT JOIN scores USING (period, user_id, beer_id)"""
