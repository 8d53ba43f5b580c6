"""DuckDB queries for the jobs in :mod:`maltmatch.plans.reports` that need no solver or seed."""

from maltmatch.plans.inputs_sql import (
    CATALOG_CTE,
    CELLS_CTE,
    CUSTOM_WEIGHTED_RATING_EXPR,
    top_n_sql,
)

SCORECARDS = f"""
WITH {CELLS_CTE}, {CATALOG_CTE}
SELECT beer_id, beer_name, count(*) AS n_raters, avg(overall) AS overall, avg(aroma) AS aroma,
    avg(appearance) AS appearance, avg(palate) AS palate, avg(taste) AS taste,
    avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM cells LEFT JOIN catalog USING (beer_id) GROUP BY beer_id, beer_name"""

_WEIGHT_COLUMNS = "w_aroma, w_appearance, w_palate, w_taste"

LEADERBOARDS_BY_PREFERENCE = f"""
WITH {CELLS_CTE},
levels AS (VALUES (1), (2)),
means AS (
    SELECT {_WEIGHT_COLUMNS}, beer_id, count(*) AS n_raters, avg({CUSTOM_WEIGHTED_RATING_EXPR}) AS mean_rating
    FROM cells, levels a(w_aroma), levels b(w_appearance), levels c(w_palate), levels d(w_taste)
    GROUP BY ALL HAVING n_raters >= 5)
SELECT {_WEIGHT_COLUMNS}, rank, beer_id, n_raters, mean_rating
FROM {top_n_sql("means", _WEIGHT_COLUMNS, "round(mean_rating, 9) DESC, beer_id", 20)}"""
