"""Fit many logistic regressions to cross-validation folds, sharing passes over the data."""

import operator
from collections.abc import Generator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from threading import Lock

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    transform,
    unwrap_udt,
)

from threadmood.functions.polarity import sigmoid
from threadmood.learning import blocks
from threadmood.learning.classifier import (
    TOLERANCE,
    Classifier,
    base_rate_classifier,
    label_counts,
    coalesce_for_fitting,
)
from threadmood.learning.lbfgs import Evaluation, dot, minimize

# Each active fit uses about 35 MB at the maximum vocabulary size, so run one batch at a time
# across all threads.
_FITS_PER_PASS = 6
_FIT_LOCK = Lock()
# Above this size, gradients are still summed as float64 but are collected and stored as float32.
_MAX_DOUBLE_FEATURES = 2**16

# Pickle the module by value so that the executors do not need this package installed.
cloudpickle.register_pickle_by_value(blocks)


@dataclass(frozen=True)
class FitSpec:
    """Parameters of one fit: the L2 `penalty` and the `held_out` fold to exclude, if any."""

    penalty: float
    held_out: int | None = None


class Folds:
    """Context manager that persists examples (`fold`, `label`, `features`) on the executors.

    All fits share the cached data. Lost partitions are recomputed from lineage.
    """

    def __init__(self, examples: DataFrame, n_features: int):
        self.spark = examples.sparkSession
        self.n_features = n_features
        self._precision = (
            np.float32 if n_features > _MAX_DOUBLE_FEATURES else np.float64
        )
        examples = examples.filter(isnotnull("fold"))
        fold_counts = examples.groupBy("fold").agg(*label_counts()).collect()
        self._counts = {
            fold: (n_examples, n_ones) for fold, n_examples, n_ones in fold_counts
        }

        vector = unwrap_udt("features")
        indices = coalesce(
            vector["indices"], transform(vector["values"], lambda _, i: i)
        )
        sparse_df = examples.select(
            "fold",
            "label",
            concat(indices, array(lit(n_features))).alias("indices"),
            concat(vector["values"], array(lit(1.0))).alias("values"),
        )
        total, _ = self._counts_without(None)
        parallelism = self.spark.sparkContext.defaultParallelism
        coalesced_df = coalesce_for_fitting(sparse_df, max(total, 1)).coalesce(
            parallelism
        )
        self._blocks = coalesced_df.mapInArrow(
            blocks.pack, blocks.PACKED_SCHEMA
        ).rdd.map(blocks.unpack)

    def __enter__(self) -> "Folds":
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *error: object) -> None:
        self._blocks.unpersist()

    def fit(self, specs: Sequence[FitSpec], max_iterations: int) -> list[Classifier]:
        """Fit one classifier per spec, matching `fit_classifier` for the same folds and penalty."""
        classifiers = []
        for start in range(0, len(specs), _FITS_PER_PASS):
            batch = specs[start : start + _FITS_PER_PASS]
            with _FIT_LOCK:
                classifiers += self._run(
                    [self._search(spec, max_iterations) for spec in batch]
                )
        return classifiers

    def predict_held_out(
        self, specs: Sequence[FitSpec], classifiers: Sequence[Classifier]
    ) -> DataFrame:
        """Return `label` and `probability` for each held-out fold; `trial` is the spec's index."""
        broadcast = self.spark.sparkContext.broadcast(
            {
                i: (spec.held_out, classifiers[i].coefficients)
                for i, spec in enumerate(specs)
            }
        )
        log_odds_rdd = self._blocks.mapPartitions(
            lambda partition: blocks.held_out_log_odds(partition, broadcast.value)
        )
        schema = "trial int, label array<int>, log_odds array<double>"
        return (
            self.spark.createDataFrame(log_odds_rdd, schema, verifySchema=False)
            .select("trial", inline(arrays_zip("label", "log_odds")))
            .select("trial", "label", sigmoid(col("log_odds")).alias("probability"))
        )

    def _counts_without(self, held_out: int | None) -> tuple[int, int]:
        train_counts = [
            counts for fold, counts in self._counts.items() if fold != held_out
        ]
        return sum(n_examples for n_examples, _ in train_counts), sum(
            n_ones for _, n_ones in train_counts
        )

    @cached_property
    def _moments(self) -> list[tuple[int, np.ndarray]]:
        moments_rdd = self._blocks.mapPartitions(
            partial(blocks.moments, size=self.n_features + 1)
        )
        n_partitions = min(len(self._counts), moments_rdd.getNumPartitions())
        return moments_rdd.reduceByKey(operator.add, n_partitions).collect()

    def _standardization(
        self, held_out: int | None, n_examples: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's mean and inverse standard deviation (0 for constant features)."""
        sums = sum(moments for fold, moments in self._moments if fold != held_out)
        mean, mean_square = sums[:, :-1] / n_examples
        variance = (mean_square - mean**2) * n_examples / (n_examples - 1)
        return (
            mean.copy(),
            np.where(variance > 1e-12 * mean_square, variance, np.inf) ** -0.5,
        )

    def _search(
        self, spec: FitSpec, max_iterations: int
    ) -> Generator[tuple, Evaluation, Classifier]:
        """Run L-BFGS for one spec and return the fitted classifier.

        Yields `blocks.CoefficientsByFit` entries and receives the summed loss and gradient of each.
        """
        n_examples, n_ones = self._counts_without(spec.held_out)
        baseline = base_rate_classifier(self.n_features, n_examples, n_ones)
        if not (baseline.saw_both_labels and self.n_features):
            return baseline
        mean, scale = self._standardization(spec.held_out, n_examples)

        def to_classifier(point: np.ndarray) -> Classifier:
            weights = point[:-1] * scale
            return Classifier(
                weights, float(point[-1]) - dot(weights, mean), n_examples
            )

        def objective(
            point: np.ndarray, loss: float, gradient_sum: np.ndarray
        ) -> Evaluation:
            weights = point[:-1]
            gradient = gradient_sum.astype(np.float64) / n_examples
            gradient[:-1] = (
                gradient[:-1] - gradient[-1] * mean
            ) * scale + spec.penalty * weights
            return (
                loss / n_examples + spec.penalty * dot(weights, weights) / 2,
                gradient,
            )

        optimizer = minimize(
            baseline.coefficients, max_iterations, TOLERANCE, self._precision
        )
        point = next(optimizer)
        while True:
            evaluation = yield spec.held_out, to_classifier(point).coefficients
            try:
                point = optimizer.send(objective(point, *evaluation))
            except StopIteration as stop:
                return to_classifier(stop.value)

    def _run(self, optimizers: Sequence[Generator]) -> list[Classifier]:
        classifiers = {}
        evaluations = dict.fromkeys(range(len(optimizers)))
        while evaluations:
            coefficients_by_fit = {}
            for i, evaluation in evaluations.items():
                try:
                    coefficients_by_fit[i] = optimizers[i].send(evaluation)
                except StopIteration as stop:
                    classifiers[i] = stop.value
            evaluations = (
                self._evaluate(coefficients_by_fit) if coefficients_by_fit else {}
            )
        return [classifiers[i] for i in range(len(optimizers))]

    def _evaluate(
        self, coefficients_by_fit: blocks.CoefficientsByFit
    ) -> Mapping[int, Evaluation]:
        """Compute the loss and gradient of every fit in a single pass over the data.

        Partial gradients are reduced on the executors, so the driver collects only one per fit.
        """
        broadcast = self.spark.sparkContext.broadcast(coefficients_by_fit)
        dtype = self._precision
        gradients_rdd = self._blocks.mapPartitions(
            lambda partition: blocks.compute_gradients(partition, broadcast.value)
        )
        if gradients_rdd.getNumPartitions() > 1:
            gradients_rdd = gradients_rdd.reduceByKey(
                operator.add, len(coefficients_by_fit)
            )
        try:
            return gradients_rdd.mapValues(
                lambda sums: (sums[-1], sums[:-1].astype(dtype))
            ).collectAsMap()
        finally:
            broadcast.destroy()
