"""Tests comparing models trained in shared data passes with separate MLlib fits."""

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors

from threadmood.learning.classifier import fit_classifier
from threadmood.learning.folds import FitSpec, Folds
from threadmood.learning.training import TrainingSettings, cross_validate
from threadmood.learning.vocabulary import MAX_TERMS
from threadmood.sources.scratch import materialize

N_FEATURES = 40


def generate_examples(spark, n_features):
    """Generate examples where feature 0 is constant, 1 is continuous, the next 37 are binary and the rest are zero."""
    rng, rows = np.random.default_rng(5), []
    for n in range(300):
        active_indices = np.flatnonzero(rng.random(37) < rng.random() / 2) + 2
        values = {
            0: 1.0,
            1: 5 + rng.normal(),
            **dict.fromkeys(active_indices.tolist(), 1.0),
        }
        label = int(values[1] + 2 * (2 in values) + rng.normal() > 6)
        rows.append((n % 3 + 1, label, Vectors.sparse(n_features, values)))
    rows[0] = (*rows[0][:2], Vectors.dense(rows[0][2].toArray()))
    return materialize(
        spark.createDataFrame(rows, ["fold", "label", "features"]), "examples"
    )


@pytest.fixture(scope="module")
def examples(spark):
    return generate_examples(spark, N_FEATURES)


@pytest.fixture
def many_tasks(monkeypatch):
    monkeypatch.setattr("threadmood.learning.classifier._MIN_EXAMPLES_PER_TASK", 50)


@pytest.mark.parametrize("iterations", [2, 10])
def test_shared_pass_fits_match_separate_fits(examples, many_tasks, iterations):
    fit_specs = [FitSpec(0.001, 1), FitSpec(0.1, 2), FitSpec(10.0, 3), FitSpec(1.0)]
    with Folds(examples, N_FEATURES) as folds:
        classifiers = folds.fit(fit_specs, iterations)
        predictions = folds.predict_held_out(fit_specs, classifiers).collect()

    for trial, (spec, classifier) in enumerate(
        zip(fit_specs, classifiers, strict=True)
    ):
        is_held_out = examples.fold.eqNullSafe(spec.held_out)
        reference = fit_classifier(
            examples.filter(~is_held_out), N_FEATURES, spec.penalty, iterations
        )
        assert classifier.n_examples == reference.n_examples
        assert classifier.coefficients == pytest.approx(
            reference.coefficients, abs=1e-10
        )
        expected = [
            row.probability
            for row in reference.predict(examples.filter(is_held_out)).collect()
        ]
        actual = [row.probability for row in predictions if row.trial == trial]
        assert sorted(actual) == pytest.approx(sorted(expected), abs=1e-10)


@pytest.mark.parametrize("kept", ["label = 1", "label = 0", "false"])
def test_auc_is_null_for_folds_without_both_classes(examples, kept):
    settings = TrainingSettings(penalties=(0.1, 1.0), folds=3)
    penalty, metrics_df = cross_validate(examples.filter(kept), N_FEATURES, settings)
    assert penalty == 1.0 and [row.auc for row in metrics_df.collect()] == [None] * 6


def test_cross_validation_shares_spark_jobs_across_folds(spark, examples):
    sc = spark.sparkContext
    settings = TrainingSettings(penalties=(0.01, 0.1), folds=3)
    sc.setLocalProperty("spark.jobGroup.id", "validation")
    try:
        cross_validate(examples, N_FEATURES, settings)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("validation")) < 40


def test_large_gradients_are_collected_once_per_fit_at_four_bytes_per_term(
    spark, many_tasks, monkeypatch
):
    examples = generate_examples(spark, MAX_TERMS)
    payload_sizes = []
    original_collect = RDD.collectAsMap

    def collect_and_record_size(rdd):
        collected = original_collect(rdd)
        payload_sizes.append(len(pickle.dumps(collected)))
        return collected

    monkeypatch.setattr(RDD, "collectAsMap", collect_and_record_size)
    with Folds(examples, MAX_TERMS) as folds:
        (classifier,) = folds.fit([FitSpec(1.0)], 10)

    assert max(payload_sizes) < 4.1 * MAX_TERMS
    reference = fit_classifier(examples, MAX_TERMS)
    assert np.abs(classifier.coefficients - reference.coefficients).max() < 1e-6
