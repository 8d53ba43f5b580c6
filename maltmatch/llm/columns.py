"""Helpers for column expressions that operate on arrays within a row."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if nested functions reuse it."""
    return F.transform(F.array(value), func)[0]


def nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal, sent to Spark as one JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
