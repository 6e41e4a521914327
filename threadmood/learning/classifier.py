"""Binary linear classifier over feature vectors."""

import math
from dataclasses import dataclass
from functools import cache
from threading import Semaphore

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, count, count_if, lit, unwrap_udt

from threadmood.functions.polarity import sigmoid
from threadmood.sources.files import read_parquet, create_small_dataframe

TOLERANCE = 1e-6
_SAVED_MODEL_SCHEMA = "weights array<double>, intercept double, n_examples bigint"
_MIN_EXAMPLES_PER_TASK = 20_000
_MAX_GRADIENTS_PER_MERGE = 64
# L-BFGS keeps dozens of dense vectors in memory, each 2 MB at the maximum vocabulary size.
_HEAP_BYTES_PER_FIT = 340 * 2**20


@dataclass(frozen=True, eq=False)
class Classifier:
    """Linear model whose log-odds of label 1 are `dot(weights, features) + intercept`.

    `n_examples` is the training set size, if known.
    """

    weights: np.ndarray
    intercept: float
    n_examples: int | None = None

    @classmethod
    def of(cls, coefficients: np.ndarray) -> "Classifier":
        """Create a classifier from an array of weights followed by the intercept."""
        return cls(coefficients[:-1], float(coefficients[-1]))

    @property
    def coefficients(self) -> np.ndarray:
        """The weights followed by the intercept."""
        return np.append(self.weights, self.intercept)

    @property
    def saw_both_labels(self) -> bool:
        """Whether the training data contained both classes."""
        return bool(self.n_examples) and math.isfinite(self.intercept)

    def log_odds(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the log-odds of label 1, computed from `features`."""
        if not self.weights.any():
            return df.withColumn(output_col, lit(self.intercept))
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.weights),
            inputCol="features",
            outputCol=output_col,
        )
        products = unwrap_udt(output_col)["values"]
        total = aggregate(products, lit(self.intercept), lambda acc, x: acc + x)
        return scaler.transform(df).withColumn(output_col, total)

    def predict(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add a column with the probability of label 1, computed from `features`."""
        return self.log_odds(df, output_col).withColumn(
            output_col, sigmoid(col(output_col))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.weights, self.intercept, self.n_examples)
        create_small_dataframe(spark, [row], _SAVED_MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        weights, intercept, n_examples = (
            read_parquet(spark, path, _SAVED_MODEL_SCHEMA).toArrow().columns
        )
        return cls(
            weights[0].values.to_numpy(), intercept[0].as_py(), n_examples[0].as_py()
        )


def coalesce_for_fitting(examples: DataFrame, n_examples: int) -> DataFrame:
    """Coalesce small partitions, since every task returns a dense gradient on each iteration."""
    return examples.coalesce(math.ceil(n_examples / _MIN_EXAMPLES_PER_TASK))


@cache
def _create_fit_semaphore(heap_bytes: int) -> Semaphore:
    return Semaphore(max(1, heap_bytes // _HEAP_BYTES_PER_FIT))


def fit_regression(
    estimator: LogisticRegression, examples: DataFrame, n_examples: int
) -> LogisticRegressionModel:
    """Fit the estimator without exhausting driver memory.

    Gradients are tree-aggregated on the executors so that few reach the driver, and a semaphore
    limits concurrent fits to as many as the driver's JVM heap can hold.
    """
    n_tasks = math.ceil(n_examples / _MIN_EXAMPLES_PER_TASK)
    depth = max(2, math.ceil(math.log(n_tasks, _MAX_GRADIENTS_PER_MERGE)))
    coalesced_df = coalesce_for_fitting(
        examples.select("label", "features"), n_examples
    )
    with _create_fit_semaphore(
        examples.sparkSession._jvm.java.lang.Runtime.getRuntime().maxMemory()
    ):
        return estimator.fit(coalesced_df, {estimator.aggregationDepth: depth})


def label_counts() -> list[Column]:
    """Return aggregate expressions that count all examples and those with label 1."""
    return [count("*"), count_if(col("label") == 1)]


def base_rate_classifier(n_features: int, n_examples: int, n_ones: int) -> Classifier:
    """Return an intercept-only classifier that predicts the base rate of label 1."""
    if n_examples == 0:
        return Classifier(np.zeros(n_features), 0.0, n_examples)
    if n_ones in (0, n_examples):
        return Classifier(
            np.zeros(n_features), math.inf if n_ones else -math.inf, n_examples
        )
    return Classifier(
        np.zeros(n_features), math.log(n_ones / (n_examples - n_ones)), n_examples
    )


def fit_classifier(
    examples: DataFrame,
    n_features: int,
    penalty: float = 1.0,
    max_iterations: int = 10,
    tolerance: float = TOLERANCE,
    counts: tuple[int, int] | None = None,
) -> Classifier:
    """Fit a logistic regression of `label` on `features`, L2-penalising the standardised weights.

    Single-class input yields a model that always predicts that class, and empty input yields one
    that predicts 0.5. Pass precomputed `label_counts` as `counts` to skip the aggregation.
    """
    n_examples, n_ones = counts or examples.agg(*label_counts()).first()
    if n_ones in (0, n_examples) or n_features == 0:
        return base_rate_classifier(n_features, n_examples, n_ones)
    estimator = LogisticRegression(
        regParam=penalty, maxIter=max_iterations, tol=tolerance
    )
    model = fit_regression(estimator, examples, n_examples)
    return Classifier(model.coefficients.toArray(), model.intercept, n_examples)
