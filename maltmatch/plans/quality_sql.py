"""DuckDB queries for the jobs in :mod:`maltmatch.plans.quality`."""

REQUEST_STATUS = """
SELECT request_id, copies,
    CASE WHEN user_id IS NULL AND profile_name IS NULL THEN 'no_user'
        WHEN (w_aroma IN (1, 2) AND w_appearance IN (1, 2) AND w_palate IN (1, 2)
            AND w_taste IN (1, 2)) IS NOT TRUE THEN 'bad_weight'
        WHEN user_id IS NOT NULL
            AND NOT EXISTS (FROM beer_ratings r WHERE r.user_id = q.user_id) THEN 'unknown_user'
        WHEN profile_name IS NOT NULL
            AND NOT EXISTS (FROM beer_reviews WHERE review_profilename = q.profile_name)
            THEN 'unknown_profile'
        ELSE 'ok' END AS status
FROM (SELECT *, count(*) AS copies FROM rec_requests GROUP BY ALL) q"""

QUALITY_AUDIT = """
WITH submissions AS (
    SELECT 'beer_ratings' AS source, [if(user_id IS NULL, NULL, 1), if(beer_id IS NULL, NULL, 1),
        overall, aroma, appearance, palate, taste] AS entries
    FROM beer_ratings
    UNION ALL
    SELECT 'beer_reviews', [if(review_profilename IS NULL, NULL, 1), if(beerid IS NULL, NULL, 1),
        review_overall, review_aroma, review_appearance, review_palate, review_taste]
    FROM beer_reviews),
fields AS (
    SELECT source, field, place
    FROM unnest(['beer_ratings', 'beer_reviews']) sources(source),
        unnest(['user', 'beer', 'overall', 'aroma', 'appearance', 'palate', 'taste'])
            WITH ORDINALITY names(field, place)),
found AS (SELECT *, entries[place] AS x FROM fields LEFT JOIN submissions USING (source))
SELECT source, field, count(entries) AS n_rows, n_rows - count(x) AS n_null,
    count(*) FILTER (NOT isfinite(x)) AS n_not_finite, count(*) FILTER (x = 0) AS n_zero,
    count(*) FILTER (isfinite(x) AND x < 0) AS n_negative,
    count(*) FILTER (isfinite(x) AND x > 5) AS n_above_five
FROM found GROUP BY source, field"""
