"""Multiclass classifier for positive, negative and neither, with probabilities that sum to 1."""

import math
import posixpath
from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, element_at, greatest, lit

from threadmood.functions.ngrams import term_bag
from threadmood.learning.classifier import Classifier, fit_regression
from threadmood.learning.training import TrainingSettings, with_split
from threadmood.learning.vocabulary import RANKED_TERMS_SCHEMA, Vocabulary, rank_terms
from threadmood.operators.labels import CLASSES, label_class
from threadmood.sources.files import read_parquet, write_and_read
from threadmood.sources.scratch import materialize


class ThreeWayModel:
    """Multinomial logistic regression with a vocabulary and a linear scorer per class."""

    def __init__(self, vocabulary: Vocabulary, scorers: Mapping[str, Classifier]):
        self.vocabulary = vocabulary
        self.scorers = scorers

    @classmethod
    def train(
        cls, bags: DataFrame, model_dir: str, settings: TrainingSettings
    ) -> "ThreeWayModel":
        """Fit the vocabulary and weights on the `ngrams` and `label` columns, and save both."""
        terms = write_and_read(
            rank_terms(bags), posixpath.join(model_dir, "vocabulary")
        )
        vocabulary = Vocabulary.from_table(terms)
        vectors = materialize(
            vocabulary.vectorize(bags).select("label", "features"), "vectors"
        )
        scorers = _fit_class_classifiers(vectors, len(vocabulary), settings)
        for name, scorer in scorers.items():
            scorer.save(bags.sparkSession, posixpath.join(model_dir, name))
        return cls(vocabulary, scorers)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ThreeWayModel":
        terms = read_parquet(
            spark, posixpath.join(model_dir, "vocabulary"), RANKED_TERMS_SCHEMA
        )
        scorers = {
            name: Classifier.load(spark, posixpath.join(model_dir, name))
            for name in CLASSES
        }
        return cls(Vocabulary.from_table(terms), scorers)

    def predict(self, bags: DataFrame) -> DataFrame:
        """Add `p_pos`, `p_neg`, `p_neither` and the most probable class as `predicted`."""
        df = self.vocabulary.vectorize(bags)
        for name in CLASSES:
            df = self.scorers[name].log_odds(df, f"_{name}")
        logits = [col(f"_{name}") for name in CLASSES]
        exps = [F.exp(logit - greatest(*logits)) for logit in logits]
        argmax = array_position(array(*logits), greatest(*logits)).cast("int")
        return df.select(
            *bags.columns,
            *((exp / sum(exps)).alias(f"p_{name}") for name, exp in zip(CLASSES, exps)),
            element_at(lit(list(CLASSES)), argmax).alias("predicted"),
        )


def _fit_class_classifiers(
    vectors: DataFrame, n_features: int, settings: TrainingSettings
) -> dict[str, Classifier]:
    """Fit one scorer per class.

    A class with no examples gets probability 0, unless all classes are empty.
    """
    counts = dict(vectors.groupBy("label").count().collect())
    present = [name for name in CLASSES if name in counts]
    zero_weights = np.zeros(n_features)
    scorers = {
        name: Classifier(zero_weights, -math.inf if present else 0.0)
        for name in CLASSES
    }
    if len(present) < 2:
        return scorers | {name: Classifier(zero_weights, 0.0) for name in present}
    indexed_df = vectors.withColumn(
        "label", array_position(lit(present), col("label")) - 1
    )
    regression = LogisticRegression(
        family="multinomial", regParam=settings.penalty, maxIter=settings.max_iterations
    )
    model = fit_regression(regression, indexed_df, sum(counts.values()))
    fitted = zip(
        present, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )
    return scorers | {
        name: Classifier(weights, float(bias)) for name, weights, bias in fitted
    }


def classify_examples(
    examples: DataFrame, model_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train and save a model on the training split, then predict on all labelled examples."""
    split = with_split(examples, "three-way", settings).withColumn(
        "ngrams", term_bag("body")
    )
    label = label_class().alias("label")
    bags = materialize(split.select("id", label, "in_training", "ngrams"), "bags")
    model = ThreeWayModel.train(bags.filter("in_training"), model_dir, settings)
    return model.predict(bags).drop("ngrams")
