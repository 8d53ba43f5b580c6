"""Fit a small ridge regression per group."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.arrays import to_list_array, to_matrix


def fit_ridge_by_group(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    penalty: Column,
    prior: float = 0.0,
    min_samples: int = 1,
) -> DataFrame:
    """Return ``(key, n_samples, solution)`` for each group with at least ``min_samples`` rows.

    The solution minimises the group's squared error in predicting ``target`` from ``features``
    (all SQL expressions) plus ``penalty * sum((coefficient - prior) ** 2)``. The penalty may
    reference ``n_samples``. Spark sums the normal equations with partial aggregation, so a group
    of any size reaches Python as a single row.
    """
    n_features = len(features)
    triu = np.triu_indices(n_features)
    sums = [f"sum(x{i} * x{j})" for i, j in zip(*triu)] + [
        f"sum(x{i} * y)" for i in range(n_features)
    ]

    @F.arrow_udf("array<double>")
    def solve(moments: pa.Array, penalties: pa.Array) -> pa.Array:
        values = to_matrix(moments)
        reg = to_matrix(penalties)
        gram = np.empty((len(values), n_features, n_features))
        gram[:, triu[0], triu[1]] = gram[:, triu[1], triu[0]] = values[:, :-n_features]
        gram += reg[:, :, None] * np.eye(n_features)
        rhs = values[:, -n_features:] + reg * prior
        return to_list_array(np.linalg.solve(gram, rhs[:, :, None]))

    feature_exprs = [f"double({feature}) AS x{i}" for i, feature in enumerate(features)]
    return (
        df.selectExpr(key, *feature_exprs, f"{target} AS y")
        .groupBy(key)
        .agg(
            F.count("*").alias("n_samples"),
            F.expr(f"array({', '.join(sums)}) AS moments"),
        )
        .filter(F.col("n_samples") >= min_samples)
        .select(
            key, "n_samples", solve("moments", penalty.cast("double")).alias("solution")
        )
    )
