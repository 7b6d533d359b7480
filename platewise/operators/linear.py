"""Conjugate gradient solver for a linear system stored as one row per unknown."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platewise.sources.scratch import ScratchSpace, materialize


def solve_diagonally_dominant(
    system: DataFrame,
    key: str,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 500,
) -> DataFrame:
    """Add the ``solution`` x of A x = ``target``, for a symmetric, diagonally dominant matrix A.

    ``system`` has one row per unknown ``key``, with its ``target``, ``diagonal`` entry and
    ``dominance`` (the diagonal minus the sum of the row's absolute off-diagonal entries).
    ``matvec`` takes these rows with a ``value`` and returns ``term`` rows that sum to A * value
    per key.

    The error in any unknown is bounded by max(abs(residual) / dominance), so iteration stops once
    that is within ``tolerance``. In this variant (Chronopoulos and Gear, 1989), each iteration is a
    single Spark query that returns only three scalars to the driver.
    """
    columns = system.columns
    value = col("value")
    product = col("product")
    residual = col("residual")
    zeros = dict.fromkeys(["solution", "direction", "direction_product"], lit(0.0))
    with ScratchSpace(system.sparkSession) as scratch:
        state = scratch.materialize(system).withColumns(
            {"residual": col("target"), **zeros}
        )
        prev_energy = step_size = None
        for _ in range(max_iterations):
            state = state.withColumn("value", residual / col("diagonal"))
            products = matvec(state).groupBy(key).agg(F.sum("term").alias("product"))
            metrics = Observation()
            state = scratch.materialize(
                state.join(products, key).observe(
                    metrics,
                    F.sum(value * residual).alias("energy"),
                    F.sum(value * product).alias("curvature"),
                    F.max(F.abs(residual) / col("dominance")).alias("error"),
                )
            )
            if (metrics.get["error"] or 0.0) <= tolerance:
                return materialize(state.select(*columns, "solution"))

            energy, curvature = metrics.get["energy"], metrics.get["curvature"]
            momentum = energy / prev_energy if step_size else 0.0
            step_size = energy / (
                curvature - momentum * energy / step_size if step_size else curvature
            )
            prev_energy = energy
            direction = value + momentum * col("direction")
            direction_product = product + momentum * col("direction_product")
            state = state.withColumns(
                {
                    "direction": direction,
                    "direction_product": direction_product,
                    "solution": col("solution") + step_size * direction,
                    "residual": residual - step_size * direction_product,
                }
            ).drop("product")
    raise RuntimeError(f"no solution within {tolerance} after {max_iterations} passes")
