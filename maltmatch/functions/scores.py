"""The five review scores and the two formulas that combine them into a single rating."""

import itertools
import math
from collections.abc import Collection
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ASPECTS = ("aroma", "appearance", "palate", "taste")
SCORES = ("overall", *ASPECTS)

# Allowed aspect weights in a request: 1 if the aspect is not preferred, 2 if it is.
PREFERENCE_LEVELS = (1, 2)


@dataclass(frozen=True, kw_only=True)
class AspectWeights:
    """Per-aspect weights. The same weights apply to every user's scores."""

    aroma: float
    appearance: float
    palate: float
    taste: float

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in astuple(self)):
            raise ValueError(f"weights must be finite and not negative: {self}")

    @property
    def total(self) -> float:
        return sum(astuple(self))


# Default weights for the neighborhood and factor model jobs.
NEIGHBORHOOD_WEIGHTS = AspectWeights(aroma=2, appearance=1, palate=2, taste=1)
FACTOR_WEIGHTS = AspectWeights(aroma=2, appearance=2, palate=2, taste=1)

PREFERENCE_SETTINGS = tuple(
    AspectWeights(**dict(zip(ASPECTS, levels)))
    for levels in itertools.product(PREFERENCE_LEVELS, repeat=len(ASPECTS))
)


def is_finite(value: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def score_weights(
    weights: AspectWeights, overall_weight: float = 2
) -> dict[str, float]:
    """Return the weight of each score in :func:`weighted_rating`, in ``SCORES`` order."""
    return {"overall": overall_weight, **asdict(weights)}


def weighted_rating(
    weights: AspectWeights = NEIGHBORHOOD_WEIGHTS, overall_weight: float = 2
) -> Column:
    """Return the weighted mean of all five scores."""
    total_weight = overall_weight + weights.total
    if total_weight <= 0:
        raise ValueError("at least one score needs a positive weight")
    return _weighted_sum(score_weights(weights, overall_weight)) / total_weight


def blended_rating(
    weights: AspectWeights = FACTOR_WEIGHTS, omit: Collection[str] = ()
) -> Column:
    """Return the average of the overall score and the weighted mean of the aspects.

    Aspects in ``omit`` are excluded from the numerator, but their weights stay in the denominator.
    """
    if weights.total <= 0:
        raise ValueError("at least one aspect needs a positive weight")
    if unknown := set(omit) - set(ASPECTS):
        raise ValueError(f"not an aspect: {', '.join(sorted(unknown))}")
    included = {
        aspect: weight
        for aspect, weight in asdict(weights).items()
        if aspect not in omit
    }
    return F.col("overall") / 2 + _weighted_sum(included) / (2 * weights.total)


def factor_rating(weights: AspectWeights = FACTOR_WEIGHTS) -> Column:
    """Return the default training target for factor models: the blended rating without appearance."""
    return blended_rating(weights, omit=("appearance",))


def _weighted_sum(weights: dict[str, float]) -> Column:
    terms = [f"{float(weight)!r}D * {score}" for score, weight in weights.items()]
    return F.expr(" + ".join(terms) or "0D")
