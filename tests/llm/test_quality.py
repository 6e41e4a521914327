"""Tests for the linear-chain CRF against brute-force enumeration, and for held-out accuracy."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import make_documents_df, prose
from threadmood.llm import queries
from threadmood.llm.crf import LinearChainCRF, fit_crf
from threadmood.llm.quality import label_lines, score_quality, train_quality_model
from threadmood.sources.files import create_small_dataframe

CHAIN_LENGTHS = np.array([4, 0, 1, 6])


def label_sequence_probabilities(model, features):
    scores = {
        labels: np.exp(
            np.array(labels) @ features @ model.weights
            + sum(
                model.transitions[transition] for transition in zip(labels, labels[1:])
            )
        )
        for labels in product((0, 1), repeat=len(features))
    }
    return {labels: score / sum(scores.values()) for labels, score in scores.items()}


def split_into_chains(values):
    return [chain for chain in np.split(values, np.cumsum(CHAIN_LENGTHS)) if len(chain)]


def junk(seed, count):
    return prose(seed, count).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def training(spark):
    text_generators = [junk, prose]
    texts = [
        "\n".join(text_generators[n % 2]((n, line), 5 + n) for line in range(5))
        for n in range(40)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n in range(40)], "doc_id long, quality int"
    )
    return make_documents_df(spark, texts), labels_df


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.random((11, 3))
    expected = [
        sum(
            np.array(labels) * p
            for labels, p in label_sequence_probabilities(model, chain).items()
        )
        for chain in split_into_chains(features)
    ]
    assert model.marginals(features, CHAIN_LENGTHS) == pytest.approx(
        np.concatenate(expected)
    )


def test_fit_is_local_maximum_of_penalized_log_likelihood():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(11, 3))
    labels = rng.integers(2, size=11)

    def objective(parameters):
        model = LinearChainCRF(parameters[:3], parameters[3:].reshape(2, 2))
        pairs = zip(split_into_chains(features), split_into_chains(labels))
        log_likelihood = sum(
            np.log(label_sequence_probabilities(model, x)[tuple(y)]) for x, y in pairs
        )
        return log_likelihood - parameters @ parameters / 2

    fitted = fit_crf(features, labels, CHAIN_LENGTHS, penalty=1.0)
    optimum = np.append(fitted.weights, fitted.transitions)
    assert all(
        objective(optimum + 0.02 * rng.normal(size=7)) < objective(optimum)
        for _ in range(30)
    )


def test_score_is_length_weighted_mean_of_line_probabilities(spark, model):
    lines = [prose("a", 30), "", prose("b", 30), junk("c", 10), junk("d", 10)]
    docs_df = make_documents_df(spark, ["\n".join(lines)])
    labeled_lines = label_lines(docs_df, model).orderBy("line").collect()

    assert [(row.line, round(row.p_good)) for row in labeled_lines] == [
        (0, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]
    assert [row.length for row in labeled_lines] == [
        len(line) for line in lines if line
    ]
    expected_score = sum(row.length * row.p_good for row in labeled_lines) / sum(
        map(len, lines)
    )
    assert score_quality(docs_df, model).first().score == pytest.approx(expected_score)


def test_capped_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    first, second = (
        train_quality_model(
            docs_df.repartition(n), labels_df, max_documents=20, max_lines=50
        )
        for n in (1, 5)
    )
    assert first.chain.weights == pytest.approx(second.chain.weights)


def test_model_trained_without_labels_scores_one_half(spark, training):
    docs_df, labels_df = training
    scores_df = score_quality(
        make_documents_df(spark, ["a\nb"]),
        train_quality_model(docs_df, labels_df.limit(0)),
    )
    assert scores_df.first().score == pytest.approx(0.5)


def test_held_out_recall_is_high_for_both_classes(spark, sample_corpus):
    scores = queries.quality_scores(spark, sample_corpus).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{sample_corpus}/labels.parquet")
    )
    recall = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert len(recall) == 2 and recall.min() > 0.9
