"""Expressions over ``array<double>`` columns of a known length.

They are unrolled because array lambdas are interpreted and would end whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, length: int) -> Column:
    return F.expr(
        " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)) or "0D"
    )


def random_normal_vector(key: str, length: int, seed: int) -> Column:
    """Return independent standard normal samples that depend only on ``key``'s value and the seed.

    Uses the Box-Muller transform over hashes because ``randn`` depends on row partitioning.
    """

    def uniform_expr(stream_id: int) -> str:
        bits = f"shiftrightunsigned(xxhash64({seed}L, {key}, {stream_id}), 12)"
        return f"(({bits} + 0.5D) / {2**52})"

    sample_exprs = (
        f"sqrt(-2 * ln({uniform_expr(2 * i)})) * cos(2 * pi() * {uniform_expr(2 * i + 1)})"
        for i in range(length)
    )
    return F.expr(f"array({', '.join(sample_exprs)})")
