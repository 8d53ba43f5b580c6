"""Sort keys and tie-breaking for deterministic rankings.

Tied scores are common, and the order of a distributed sum affects their low-order bits. Rankings
therefore compare scores at nine decimal places and break ties by ID to stay reproducible.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 9
TOLERANCE = 1e-9


def score_sort_key(score: Column | str) -> Column:
    """Return a sort key for ``score`` at nine decimal places; much cheaper than ``round``."""
    score = F.col(score) if isinstance(score, str) else score
    return F.rint(score * 10.0**DECIMALS)


def score_sort_key_array(scores: np.ndarray) -> np.ndarray:
    """Compute :func:`score_sort_key` on a NumPy array, for use on executors."""
    return np.rint(scores * 10.0**DECIMALS)


@dataclass(frozen=True)
class TieBreaker:
    """The sort order of IDs with equal scores."""

    as_text: bool
    descending: bool

    def best_first(self, score_col: str, id_col: str) -> list[Column]:
        """Return sort expressions that order by descending score and break ties by ID."""
        tie_key = F.col(id_col).cast("string") if self.as_text else F.col(id_col)
        return [
            score_sort_key(score_col).desc(),
            tie_key.desc() if self.descending else tie_key.asc(),
        ]

    def sort_indices(self, ids: pa.Array | pa.ChunkedArray) -> pa.Array:
        """Return the indices that sort ``ids`` in tie-break order, for use on executors."""
        keys = ids.cast(pa.string()) if self.as_text else ids
        return pc.array_sort_indices(
            keys, order="descending" if self.descending else "ascending"
        )


NUMERIC_ID_ASC = TieBreaker(as_text=False, descending=False)
STRING_ID_DESC = TieBreaker(as_text=True, descending=True)
