"""DuckDB reference queries for the jobs in :mod:`maltmatch.plans.ingest`."""

from maltmatch.plans.inputs_sql import (
    CATALOG_CTE,
    CELLS_CTE,
    MERGED_CELLS_CTE,
    REVIEWS_CTE,
)

MERGED_RATINGS = f"WITH {MERGED_CELLS_CTE} SELECT * FROM merged"

CATALOG_FROM_REVIEWS = """
SELECT beerid AS beer_id, first(beer_name ORDER BY seq) AS beer_name, count(*) AS n_reviews,
    count(DISTINCT beer_name) AS n_names
FROM beer_reviews WHERE beerid IS NOT NULL GROUP BY beerid"""

MERGED_CATALOG = f"""
WITH {CATALOG_CTE}, {REVIEWS_CTE}
SELECT beer_id, coalesce(c.beer_name, r.beer_name) AS beer_name, c.beer_name AS catalog_name,
    r.beer_name AS review_name,
    CASE WHEN catalog_name = review_name THEN 'same'
        WHEN catalog_name <> review_name THEN 'differs'
        WHEN catalog_name IS NOT NULL THEN 'catalog_only'
        WHEN review_name IS NOT NULL THEN 'reviews_only' ELSE 'unnamed' END AS status
FROM catalog c FULL JOIN review_names r USING (beer_id)"""

UNIFIED_SCORES = f"""
WITH {CELLS_CTE}, {REVIEWS_CTE},
known AS (
    SELECT lower(trim(profile_name, ' ')) AS name, min(user_id)::VARCHAR AS known_id
    FROM reviewers GROUP BY name HAVING count(*) = 1),
owned AS (
    SELECT *, 'user' AS side, user_id::VARCHAR AS id, false AS is_review FROM ratings
    UNION ALL BY NAME
    SELECT *, if(known_id IS NULL, 'profile', 'user') AS side, coalesce(known_id, name) AS id,
        true AS is_review
    FROM (SELECT *, lower(trim(profile_name, ' ')) AS name FROM rated_reviews)
    LEFT JOIN known USING (name))
SELECT side, id, beer_id, overall, aroma, appearance, palate, taste,
    count(*) FILTER (NOT is_review) OVER cell AS n_ratings,
    count(*) FILTER (is_review) OVER cell AS n_reviews
FROM owned WINDOW cell AS (PARTITION BY side, id, beer_id)
QUALIFY row_number() OVER (cell ORDER BY is_review DESC, seq DESC) = 1"""
