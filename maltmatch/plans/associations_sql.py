"""DuckDB reference queries for the jobs in :mod:`maltmatch.plans.associations`."""

from maltmatch.plans.inputs_sql import CATALOG_CTE, top_n_sql

RULE_LISTS = f"""
WITH RECURSIVE {CATALOG_CTE},
tried AS MATERIALIZED (
    SELECT DISTINCT user_id, beer_id FROM beer_ratings
    WHERE user_id IS NOT NULL AND beer_id IS NOT NULL),
enough AS MATERIALIZED (SELECT greatest(5, count(DISTINCT user_id) / 500) FROM tried),
held (user_id, beers, support) AS (
    SELECT user_id, [beer_id], count(*) OVER (PARTITION BY beer_id) AS n
    FROM tried QUALIFY n >= (FROM enough)
    UNION ALL
    SELECT user_id, list_append(beers, beer_id), count(*) OVER (PARTITION BY beers, beer_id) AS n
    FROM held JOIN tried USING (user_id) WHERE beer_id > beers[-1] QUALIFY n >= (FROM enough)),
rules AS (
    SELECT beers, beer_id, count(*) AS support, count(*) / any_value(held.support) AS confidence
    FROM held JOIN tried USING (user_id) WHERE NOT list_contains(beers, beer_id)
    GROUP BY beers, beer_id HAVING count(*) >= (FROM enough)),
best AS (
    SELECT user_id, beer_id, array_to_string(beers, ',') AS basis, rules.support, confidence
    FROM held JOIN rules USING (beers) ANTI JOIN tried USING (user_id, beer_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, beer_id
        ORDER BY confidence DESC, rules.support DESC, len(beers), basis))
SELECT user_id, rank, beer_id, beer_name, basis, support, confidence
FROM {top_n_sql("best", "user_id", "confidence DESC, support DESC, beer_id", 20)}
LEFT JOIN catalog USING (beer_id)"""
