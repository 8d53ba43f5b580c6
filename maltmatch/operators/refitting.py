"""Fit and update factor models using only aggregations, so results are independent of row order."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.operators.factor_model import FactorModel
from maltmatch.operators.ridge import fit_ridge_by_group
from maltmatch.operators.training import LEARNING_RATE, REGULARIZATION
from maltmatch.workspace import materialize, release_tables

_OTHER_KEY = {"profile_name": "beer_id", "beer_id": "profile_name"}


def apply_averaged_gradient_step(
    model: FactorModel,
    samples: DataFrame,
    learning_rate: float = LEARNING_RATE,
    reg: float = REGULARIZATION,
) -> FactorModel:
    """Compute one gradient update per sample from ``model`` and average them per profile and beer.

    As in training, the beer factor update uses the already updated profile factors.
    """
    factor_indices = range(model.n_factors)

    def update_sql(param: str, feature: str) -> str:
        return (
            f"{param} + {learning_rate!r}D * (error * {feature} - {reg!r}D * {param})"
        )

    profile_updates = [update_sql(f"p[{i}]", f"q[{i}]") for i in factor_indices]
    beer_updates = [
        update_sql(f"q[{i}]", f"({profile_updates[i]})") for i in factor_indices
    ]
    residuals = model.attach(samples).withColumn("error", F.expr("rating - prediction"))

    def update_side(
        current: DataFrame, key: str, bias_col: str, updates: list[str]
    ) -> DataFrame:
        means = residuals.groupBy(key).agg(
            F.count("*").alias("n_samples"),
            F.expr(f"avg({update_sql(bias_col, '1')}) AS bias"),
            F.expr(
                f"array({', '.join(f'avg({update})' for update in updates)}) AS factors"
            ),
        )
        return _apply_fitted_values(current, means, key)

    return replace(
        model,
        profiles=update_side(
            model.profiles, "profile_name", "profile_bias", profile_updates
        ),
        beers=update_side(model.beers, "beer_id", "beer_bias", beer_updates),
    )


def fold_in_profiles(
    model: FactorModel, samples: DataFrame, reg: float = REGULARIZATION
) -> DataFrame:
    """Fit ``(profile_name, n_samples, bias, factors)`` for profiles missing from ``model``."""
    new_profile_samples = samples.join(model.profiles, "profile_name", "left_anti")
    return _solve_side(model, new_profile_samples, "profile_name", model.beers, reg)


def refit_als(
    model: FactorModel, samples: DataFrame, sweeps: int = 3, reg: float = REGULARIZATION
) -> FactorModel:
    """Refit with ``sweeps`` iterations of alternating least squares: profiles first, then beers.

    Samples with an unknown profile or beer are skipped. Rows without samples keep their values.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    samples = materialize(
        model.predict(samples).select("profile_name", "beer_id", "rating")
    )
    beers, previous_tables = model.beers, []
    for _ in range(sweeps):
        profiles = materialize(_solve_side(model, samples, "profile_name", beers, reg))
        beers = materialize(_solve_side(model, samples, "beer_id", profiles, reg))
        release_tables(*previous_tables)
        previous_tables = [profiles, beers]
    release_tables(samples)
    return replace(
        model,
        profiles=_apply_fitted_values(model.profiles, profiles, "profile_name"),
        beers=_apply_fitted_values(model.beers, beers, "beer_id"),
    )


def fit_biases(
    samples: DataFrame, sweeps: int = 10, reg: float = REGULARIZATION
) -> FactorModel:
    """Fit a bias-only model by solving beer biases, then profile biases, ``sweeps`` times."""
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    samples = materialize(samples.select("profile_name", "beer_id", "rating"))
    mean = samples.agg(F.avg("rating")).first()[0] or 0.0
    bias = F.expr(f"avg(rating - {mean!r}D - bias) / {1 + reg!r}D AS bias")

    def solve_biases(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias("n_samples"), bias)

    with_profile_bias = samples.withColumn("bias", F.lit(0.0))
    previous_tables = []
    for _ in range(sweeps):
        beers = materialize(solve_biases(with_profile_bias, "beer_id"))
        release_tables(*previous_tables)
        previous_tables = [beers]
        profiles = solve_biases(samples.join(beers, "beer_id"), "profile_name")
        with_profile_bias = samples.join(profiles, "profile_name")
    empty_factors = F.array().cast("array<double>")
    sides = (side.withColumn("factors", empty_factors) for side in (profiles, beers))
    return FactorModel(mean, *sides, n_factors=0)


def _solve_side(
    model: FactorModel, samples: DataFrame, key: str, fixed: DataFrame, reg: float
) -> DataFrame:
    """Solve for the bias and factors of each ``key``, holding the other side ``fixed``."""
    solutions = fit_ridge_by_group(
        samples.join(fixed.select(_OTHER_KEY[key], "bias", "factors"), _OTHER_KEY[key]),
        key,
        features=["1", *[f"factors[{i}]" for i in range(model.n_factors)]],
        target=f"rating - {model.mean!r}D - bias",
        penalty=F.col("n_samples") * reg,
    )
    factors = f"slice(solution, 2, {model.n_factors}) AS factors"
    return solutions.selectExpr(key, "n_samples", "solution[0] AS bias", factors)


def _apply_fitted_values(current: DataFrame, fitted: DataFrame, key: str) -> DataFrame:
    """Return all ``current`` rows, updated with the ``fitted`` values where available."""
    old = current.selectExpr(key, "bias AS old_bias", "factors AS old_factors")
    return old.join(fitted, key, "left").selectExpr(
        key,
        "coalesce(n_samples, 0) AS n_samples",
        "coalesce(bias, old_bias) AS bias",
        "coalesce(factors, old_factors) AS factors",
    )
