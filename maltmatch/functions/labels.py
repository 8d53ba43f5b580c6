"""Row classification using an ordered list of rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none matches."""
    matches = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*matches, F.lit(otherwise))
