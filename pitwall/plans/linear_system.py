"""Linear systems with one unknown for each account, solved without bringing them to one place."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize


def conjugate_gradients(system: DataFrame, multiply: Callable[[DataFrame], DataFrame], tolerance: float = 1e-8,
                        most_passes: int = 500) -> DataFrame:
    """Solve a symmetric positive definite system: key and x for every row of ``system``.

    ``system`` holds key, the right side ``b`` and the matrix's ``diagonal``. ``multiply`` takes (key, p) and
    returns (key, product) of the matrix with p. Each pass stores one table and brings two sums to
    the driver. It ends when the residual, scaled by the diagonal, has shrunk to ``tolerance``.
    """
    r, ap, p, d = (F.col(c) for c in ("r", "product", "p", "diagonal"))
    state = materialize(system.select("key", "diagonal", F.lit(0.0).alias("x"), F.col("b").alias("r"), (F.col("b") / d).alias("p")))
    first = size = state.agg(F.sum(r * r / d)).first()[0] or 0.0
    for _ in range(most_passes):
        if size <= tolerance**2 * first or not size:
            return state.select("key", "x")
        state = materialize(state.join(multiply(state.select("key", "p")), "key"))
        step = size / state.agg(F.sum(p * ap)).first()[0]
        rest = r - step * ap
        # Summed from the residual itself: derived from the last size, it would be rounding noise where one pass solves the system.
        new = state.agg(F.sum(rest * rest / d)).first()[0]
        state = state.select("key", "diagonal", (F.col("x") + step * p).alias("x"), rest.alias("r"), (rest / d + new / size * p).alias("p"))
        size = new
    raise RuntimeError(f"no solution after {most_passes} passes")
