"""Warm-started Newton steps for logistic regression on binary term-presence vectors.

MLlib always starts from zero and stops once the loss no longer changes in floating point, which
leaves the weights of rare terms accurate to only six digits. Newton steps have neither limitation.

The objective is the total log loss plus the `Prior` penalty. Coefficient arrays hold one weight per
term followed by the intercept. Spark aggregates over the examples, so only arrays of that length
are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, explode, lit, unwrap_udt

from threadmood.learning.classifier import Classifier
from threadmood.sources.scratch import cached

# Confidently wrong predictions give the loss almost no curvature, so a full step would overshoot.
_MAX_STEP_SIZE = 1.0


@dataclass(frozen=True, eq=False)
class Prior:
    """Gaussian prior that penalises each coefficient `w` by `precision * (w - mean) ** 2 / 2`."""

    mean: np.ndarray
    precision: np.ndarray


def newton_step(
    examples: DataFrame,
    start: np.ndarray,
    prior: Prior,
    max_passes: int,
    tolerance: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Take one Newton step and return the new coefficients and the Hessian diagonal at `start`.

    `examples` must have `label` and `features` columns. The step is solved by preconditioned
    conjugate gradients, with one pass over the data per iteration, until every coefficient's
    estimated error is within `tolerance` or `max_passes` is reached.
    """
    p = col("probability")
    with cached(
        Classifier.of(start).predict(examples.select("label", "features"))
    ) as predictions:
        gradient, curvature = _sums_per_term(
            predictions, len(start), p - col("label"), p * (1 - p)
        )
        hessian_diag = curvature + prior.precision

        def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
            projected_df = Classifier.of(vector).log_odds(predictions, "change")
            (product,) = _sums_per_term(
                projected_df, len(start), p * (1 - p) * col("change")
            )
            return product + prior.precision * vector

        coefficients, residual = start, -gradient - prior.precision * (
            start - prior.mean
        )
        direction = residual / hessian_diag
        for _ in range(max_passes):
            if np.abs(residual / hessian_diag).max() <= tolerance:
                break
            rho, hvp = residual @ (residual / hessian_diag), hessian_vector_product(
                direction
            )
            alpha = rho / (direction @ hvp)
            coefficients, residual = (
                coefficients + alpha * direction,
                residual - alpha * hvp,
            )
            direction = (
                residual / hessian_diag
                + residual @ (residual / hessian_diag) / rho * direction
            )
    step = coefficients - start
    return start + step / max(1.0, np.abs(step).max() / _MAX_STEP_SIZE), hessian_diag


def _sums_per_term(
    examples: DataFrame, n_coefficients: int, *values: Column
) -> np.ndarray:
    """Sum each value over the examples containing each term; the last entry sums all examples."""
    indices = array_append(unwrap_udt("features")["indices"], n_coefficients - 1)
    table = (
        examples.withColumn(
            "place", explode(coalesce(indices, lit([n_coefficients - 1])))
        )
        .groupBy("place")
        .agg(*(F.sum(value).alias(f"sum_{i}") for i, value in enumerate(values)))
        .toArrow()
    )
    sums = np.zeros((len(values), n_coefficients))
    sums[:, table["place"].to_numpy()] = [
        column.to_numpy() for column in table.columns[1:]
    ]
    return sums
