"""DuckDB queries for the jobs in :mod:`maltmatch.plans.training` that need no solver or seed."""

from maltmatch.plans.inputs_sql import PREDICTION_EXPR, REVIEWS_CTE

_MEAN_FACTORS = ", ".join(
    f"coalesce(avg(n.factors[{i}]), any_value(s.factors[{i}])) AS f{i}"
    for i in range(1, 7)
)

AVERAGED_STEP = f"""
WITH {REVIEWS_CTE},
errors AS (
    SELECT profile_name, beer_id, rating - ({PREDICTION_EXPR}) AS e, p.bias AS p_bias, q.bias AS q_bias,
        p.factors AS p1, q.factors AS q1
    FROM samples JOIN user_factors p USING (profile_name) JOIN beer_factors q USING (beer_id)),
moved AS (
    SELECT *, list_transform(p1, lambda x, i: x + 0.02 * (e * q1[i] - 0.01 * x)) AS p2 FROM errors),
proposals(side, id, bias, factors) AS (
    SELECT 'profile', profile_name, p_bias + 0.02 * (e - 0.01 * p_bias), p2 FROM moved
    UNION ALL
    SELECT 'beer', beer_id::VARCHAR, q_bias + 0.02 * (e - 0.01 * q_bias),
        list_transform(q1, lambda x, i: x + 0.02 * (e * p2[i] - 0.01 * x))
    FROM moved),
stored(side, id, bias, factors) AS (
    SELECT 'profile', profile_name, bias, factors FROM user_factors
    UNION ALL SELECT 'beer', beer_id::VARCHAR, bias, factors FROM beer_factors)
SELECT side, id, count(n.bias) AS n_samples, coalesce(avg(n.bias), any_value(s.bias)) AS bias,
    {_MEAN_FACTORS}
FROM stored s LEFT JOIN proposals n USING (side, id) GROUP BY side, id"""

_BIAS_SWEEP_CTES = ",".join(
    f"""
beers{iteration} AS (
    SELECT beer_id, count(*) AS n_samples, sum(residual - bias) / (1.01 * count(*)) AS bias
    FROM residuals JOIN profiles{iteration - 1} USING (profile_name) GROUP BY beer_id),
profiles{iteration} AS (
    SELECT profile_name, count(*) AS n_samples, sum(residual - bias) / (1.01 * count(*)) AS bias
    FROM residuals JOIN beers{iteration} USING (beer_id) GROUP BY profile_name)"""
    for iteration in range(1, 11)
)

BIAS_BASELINE = f"""
WITH {REVIEWS_CTE},
residuals AS (SELECT profile_name, beer_id, rating - avg(rating) OVER () AS residual FROM samples),
profiles0 AS (SELECT DISTINCT profile_name, 0 AS bias FROM samples),
{_BIAS_SWEEP_CTES}
SELECT 'profile' AS side, profile_name AS id, n_samples, round(bias, 9) AS bias FROM profiles10
UNION ALL SELECT 'beer', beer_id::VARCHAR, n_samples, round(bias, 9) FROM beers10"""
