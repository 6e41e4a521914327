"""Per-term odds ratios from classifiers fitted to full convergence."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, posexplode

from threadmood.functions.polarity import POLARITIES
from threadmood.learning.classifier import Classifier, fit_classifier
from threadmood.learning.newton import Prior, newton_step
from threadmood.learning.training_sets import TrainingSets
from threadmood.session import map_concurrently
from threadmood.sources.files import create_small_dataframe

_MAX_PASSES = 1_000
_MAX_NEWTON_STEPS = 10


def fit_to_convergence(
    training_sets: TrainingSets,
    polarity: str,
    penalty: float = 1.0,
    tolerance: float = 5e-10,
) -> Classifier:
    """Fit on all examples, then refine each weight to within about `tolerance` of the optimum."""
    examples = training_sets.examples(polarity)
    initial_fit = fit_classifier(
        examples, training_sets.n_terms, penalty, _MAX_PASSES, tolerance
    )
    if not initial_fit.saw_both_labels:
        return initial_fit

    n = initial_fit.n_examples
    counts = (
        training_sets.ranked_terms.select("term_index", "n_examples")
        .toArrow()
        .sort_by("term_index")
    )
    doc_freq = counts["n_examples"].to_numpy() / n
    # A term present in every example is collinear with the intercept, so any penalty keeps its
    # weight at 0.
    variance = np.where(doc_freq < 1, doc_freq * (1 - doc_freq) * n / (n - 1), 1.0)
    prior = Prior(
        np.zeros(training_sets.n_terms + 1), np.append(n * penalty * variance, 0.0)
    )

    current = initial_fit.coefficients
    for _ in range(_MAX_NEWTON_STEPS):
        previous = current
        current, _ = newton_step(examples, previous, prior, _MAX_PASSES, tolerance)
        # Convergence is quadratic near the optimum: the error is about the squared step size.
        if np.abs(current - previous).max() ** 2 <= tolerance:
            return Classifier(
                np.where(doc_freq < 1, current[:-1], 0.0), float(current[-1]), n
            )
    raise ArithmeticError(f"the {polarity} classifier did not converge")


def compute_odds_ratios(training_sets: TrainingSets, penalty: float = 1.0) -> DataFrame:
    """Return the odds ratio (`odds_factor`) of each `term` being present, per `polarity`.

    The row with a null term holds the baseline odds, from the intercept. A polarity with only one
    class has no optimum and is omitted.
    """
    classifiers = map_concurrently(
        training_sets.spark,
        lambda p: fit_to_convergence(training_sets, p, penalty),
        POLARITIES,
    )
    rows = [
        (p, clf.coefficients)
        for p, clf in zip(POLARITIES, classifiers)
        if clf.saw_both_labels
    ]
    coefficients_df = create_small_dataframe(
        training_sets.spark, rows, "polarity string, coefficients array<double>"
    )
    return (
        coefficients_df.select(
            "polarity", posexplode("coefficients").alias("term_index", "weight")
        )
        .join(training_sets.ranked_terms, "term_index", "left")
        .select("polarity", "term", exp("weight").alias("odds_factor"))
    )
