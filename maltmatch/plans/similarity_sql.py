"""DuckDB queries for the jobs in :mod:`maltmatch.plans.similarity`."""

from maltmatch.plans.inputs_sql import (
    CELLS_CTE,
    LINKS_CTE,
    MERGED_CELLS_CTE,
    links_sql,
    top_k_links_sql,
    top_n_sql,
)

COSINE_SIMILARITY = f"""
WITH {LINKS_CTE}
SELECT beer_id AS beer_a, neighbor_id AS beer_b, similarity, support
FROM links WHERE beer_id < neighbor_id"""


def first_pair_similarity_sql(ratings: str) -> str:
    return f"""(
    SELECT beer_a, beer_b,
        coalesce(sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0), 0) AS similarity,
        count(*) AS support
    FROM (
        SELECT beer_id AS beer_a, rating AS a, lead(beer_id) OVER own AS beer_b,
            lead(rating) OVER own AS b
        FROM {ratings} WINDOW own AS (PARTITION BY user_id ORDER BY seq)
        QUALIFY row_number() OVER own = 1)
    WHERE beer_b IS NOT NULL GROUP BY ALL)"""


FIRST_PAIR_SIMILARITY = (
    f"WITH {CELLS_CTE} SELECT * FROM {first_pair_similarity_sql('ratings')}"
)

PAIR_RATINGS = f"""
WITH {CELLS_CTE}
SELECT a.beer_id AS beer_a, b.beer_id AS beer_b, user_id, a.rating AS rating_a,
    b.rating AS rating_b, count(*) OVER (PARTITION BY a.beer_id, b.beer_id) AS support
FROM cells a JOIN cells b USING (user_id) WHERE a.beer_id < b.beer_id"""

NEIGHBOR_LISTS = f"""
WITH {LINKS_CTE}
SELECT beer_id, neighbor_id, row_number() OVER (
    PARTITION BY beer_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INTEGER AS rank,
    similarity
FROM links"""

REFRESHED_PAIRS = f"""
WITH {MERGED_CELLS_CTE},
touched AS (
    SELECT DISTINCT a.beer_id, b.beer_id AS neighbor_id FROM merged a JOIN merged b USING (user_id)
    WHERE a.beer_id < b.beer_id AND (a.change <> 'unchanged' OR b.change <> 'unchanged'))
SELECT beer_id AS beer_a, neighbor_id AS beer_b, n.similarity, n.support,
    o.similarity AS old_similarity, coalesce(o.support, 0) AS old_support
FROM touched JOIN {links_sql("merged")} n USING (beer_id, neighbor_id)
    LEFT JOIN {links_sql("cells")} o USING (beer_id, neighbor_id)"""

CENTERED_SIMILARITY = f"""
WITH {CELLS_CTE},
centered AS (
    SELECT user_id, beer_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM cells),
sums AS (
    SELECT a.beer_id AS beer_a, b.beer_id AS beer_b, sum(a.x * b.x) AS product,
        sqrt(sum(a.x * a.x) * sum(b.x * b.x)) AS divisor, count(*) AS support
    FROM centered a JOIN centered b USING (user_id) WHERE a.beer_id < b.beer_id GROUP BY ALL)
SELECT beer_a, beer_b, if(divisor < 1e-12, 0, round(product / divisor, 9)) AS similarity, support
FROM sums WHERE support >= 2"""

ALSO_RATED = f"""
WITH tried AS (
    SELECT *, count(*) OVER (PARTITION BY beer_id) AS n
    FROM (SELECT DISTINCT user_id, beer_id FROM beer_ratings)
    WHERE user_id IS NOT NULL AND beer_id IS NOT NULL),
shared AS (
    SELECT a.beer_id, b.beer_id AS other_id, count(*) AS support,
        support / (a.n + b.n - support) AS jaccard,
        support * (SELECT count(DISTINCT user_id) FROM tried) / (a.n * b.n) AS lift
    FROM tried a JOIN tried b USING (user_id) WHERE a.beer_id <> b.beer_id
    GROUP BY a.beer_id, b.beer_id, a.n, b.n)
SELECT beer_id, rank, other_id, support, jaccard, lift
FROM {top_n_sql("shared", "beer_id", "jaccard DESC, other_id", 10)}"""

BEER_GROUPS = f"""
WITH RECURSIVE {LINKS_CTE},
chosen AS {top_k_links_sql("links", 3)},
mutual AS (
    SELECT beer_id, neighbor_id FROM chosen INTERSECT SELECT neighbor_id, beer_id FROM chosen),
reached(beer_id, member) AS (
    SELECT DISTINCT beer_id, beer_id FROM cells
    UNION
    SELECT r.beer_id, m.neighbor_id FROM reached r JOIN mutual m ON r.member = m.beer_id)
SELECT beer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""
