"""DuckDB SQL fragments shared by the job queries.

Constants are expressions and CTE lists over views named after the tables in the data directory.
Functions return a subquery over the given relations.
"""

SCORES_ARE_FINITE = (
    "isfinite(overall) AND isfinite(aroma) AND isfinite(appearance)"
    " AND isfinite(palate) AND isfinite(taste)"
)
WEIGHTED_RATING_EXPR = "(2 * overall + 2 * aroma + appearance + 2 * palate + taste) / 8"
CUSTOM_WEIGHTED_RATING_EXPR = """
    (2 * overall + w_aroma * aroma + w_appearance * appearance + w_palate * palate
        + w_taste * taste) / (2 + w_aroma + w_appearance + w_palate + w_taste)"""
ORDER_BY_SCORE_TEXT_ID = "round(score, 9) DESC, beer_id::VARCHAR DESC"
ORDER_BY_SCORE_ID = "round(score, 9) DESC, beer_id"


def latest_records_sql(relation: str, user_col: str = "user_id") -> str:
    return f"""(
    SELECT * FROM {relation}
    QUALIFY row_number() OVER (PARTITION BY {user_col}, beer_id ORDER BY seq DESC) = 1)"""


def top_n_sql(relation: str, partition_by: str, order_by: str, n: int) -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INTEGER AS rank
    FROM {relation} QUALIFY rank <= {n})"""


def links_sql(ratings: str, extra_key: str = "") -> str:
    """Return a subquery of the cosine similarity of each co-rated beer pair, in both directions.

    ``extra_key`` is an additional join and grouping column, including its trailing comma.
    """
    return f"""(
    SELECT {extra_key} a.beer_id, b.beer_id AS neighbor_id, count(*) AS support,
        coalesce(sum(a.rating * b.rating)
            / nullif(sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating)), 0), 0) AS similarity
    FROM {ratings} a JOIN {ratings} b USING ({extra_key} user_id)
    WHERE a.beer_id <> b.beer_id GROUP BY ALL)"""


def top_k_links_sql(links: str, k: int, condition: str = "support >= 3") -> str:
    order_by = "round(similarity, 9) DESC, neighbor_id"
    return top_n_sql(
        f"(SELECT * FROM {links} WHERE {condition})", "beer_id", order_by, k
    )


def scores_sql(histories: str, links: str, extra_key: str = "") -> str:
    return f"""(
    SELECT {extra_key} user_id, neighbor_id AS beer_id, count(*) AS n_sources,
        sum(similarity * rating) / sum(similarity) AS score
    FROM {histories} JOIN {links} USING ({extra_key} beer_id)
    GROUP BY {extra_key} user_id, neighbor_id HAVING sum(similarity) <> 0)"""


def requested_users_sql(ratings: str) -> str:
    """Return a subquery that filters ``ratings`` to the users in ``rec_requests``.

    The CTE is materialized; otherwise DuckDB would score every user before applying the filter.
    """
    return f"""(
    WITH asking AS MATERIALIZED (SELECT * FROM {ratings} SEMI JOIN rec_requests USING (user_id))
    SELECT * FROM asking)"""


def pruned_lists_sql(ratings: str) -> str:
    scores = scores_sql(ratings, top_k_links_sql(links_sql(ratings), 30))
    unseen = f"(SELECT * FROM {scores} ANTI JOIN {ratings} USING (user_id, beer_id))"
    return top_n_sql(unseen, "user_id", ORDER_BY_SCORE_TEXT_ID, 20)


CELLS_CTE = f"""
ratings AS (
    SELECT *, {WEIGHTED_RATING_EXPR} AS rating FROM beer_ratings
    WHERE user_id IS NOT NULL AND beer_id IS NOT NULL AND {SCORES_ARE_FINITE}),
cells AS {latest_records_sql("ratings")}"""

LINKS_CTE = f"{CELLS_CTE}, links AS {links_sql('cells')}"

REVIEWS_CTE = f"""
reviews AS (
    SELECT seq, beerid AS beer_id, beer_name, review_profilename AS profile_name, review_time,
        review_overall AS overall, review_aroma AS aroma, review_appearance AS appearance,
        review_palate AS palate, review_taste AS taste
    FROM beer_reviews),
review_names AS (
    SELECT beer_id, first(beer_name ORDER BY seq) AS beer_name
    FROM reviews WHERE beer_id IS NOT NULL GROUP BY ALL),
rated_reviews AS (
    SELECT *, overall / 2 + (2 * aroma + 2 * palate + taste) / 14 AS rating FROM reviews
    WHERE profile_name IS NOT NULL AND beer_id IS NOT NULL AND {SCORES_ARE_FINITE}),
review_cells AS {latest_records_sql("rated_reviews", "profile_name")},
samples AS (SELECT * FROM review_cells WHERE rating > 0)"""

PREDICTION_EXPR = "3.25 + p.bias + q.bias + list_dot_product(p.factors, q.factors)"
PREDICTIONS_CTE = f"""
predictions AS (
    SELECT profile_name, beer_id, {PREDICTION_EXPR} AS score FROM user_factors p, beer_factors q)"""

RATING_LINES_CTE = rf"""
line_fields AS (
    SELECT seq, string_split(regexp_replace(line, '\r$', ''), ',') AS fields,
        list_transform(fields[:5], lambda field: CASE
            WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(field) AS DOUBLE) END) AS scores
    FROM rating_lines),
accepted_lines AS (
    SELECT seq, scores[1] AS overall, scores[2] AS aroma, scores[3] AS appearance,
        scores[4] AS palate, scores[5] AS taste, fields[6] AS user_id, fields[7] AS beer_id,
        {WEIGHTED_RATING_EXPR} AS rating
    FROM line_fields WHERE user_id <> '' AND beer_id <> '' AND {SCORES_ARE_FINITE})"""

MERGED_CELLS_CTE = rf"""{CELLS_CTE}, {RATING_LINES_CTE},
delivery AS (
    SELECT seq, try_cast(user_id AS BIGINT) AS user_id, try_cast(beer_id AS BIGINT) AS beer_id,
        rating
    FROM accepted_lines l
    WHERE regexp_full_match(l.user_id, '\d{{1,18}}')
        AND regexp_full_match(l.beer_id, '\d{{1,18}}')),
merged AS (
    SELECT user_id, beer_id, coalesce(d.rating, c.rating) AS rating, c.rating AS old_rating,
        CASE WHEN c.rating IS NULL THEN 'inserted'
            WHEN abs(d.rating - c.rating) > 1e-9 THEN 'updated' ELSE 'unchanged' END AS change
    FROM cells c FULL JOIN {latest_records_sql("delivery")} d USING (user_id, beer_id))"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'
CATALOG_CTE = rf"""
catalog_fields AS (
    SELECT seq, regexp_replace(line, '\r$', '') AS record,
        list_transform(
            [regexp_extract(record, '^{_CSV_FIELD_PATTERN}', 1),
                regexp_extract(record, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}', 2)],
            lambda field: CASE WHEN starts_with(field, '"')
                THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM catalog_lines WHERE regexp_full_match(record, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')),
catalog AS (
    SELECT try_cast(trim(fields[1]) AS BIGINT) AS beer_id,
        last(nullif(fields[2], '') ORDER BY seq) AS beer_name
    FROM catalog_fields WHERE regexp_full_match(fields[1], ' *[+-]?\d+ *') AND beer_id IS NOT NULL
    GROUP BY ALL)"""
