"""Tests for language identification: forward-backward against brute force and held-out accuracy."""

import base64
import math

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import SYLLABLES, make_documents_df, prose, write_corpus
from threadmood.llm import queries
from threadmood.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from threadmood.llm.segmentation import Lattice, PieceTrie
from threadmood.sources.files import create_small_dataframe

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" abab", b"b a"]


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    samples = [
        (prose(n, 60, language), language) for language in SYLLABLES for n in range(8)
    ]
    rows = [
        (n, *sample)
        for n, sample in enumerate([*samples, ("γεια σου", None), ("12", "none")])
    ]
    return train_language_model(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


def test_forward_backward_matches_brute_force_enumeration():
    trie = PieceTrie(
        "\n".join(f"{base64.b64encode(p).decode()} {n}" for n, p in enumerate(PIECES))
    )
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    words = [b"ababab", b"a", b"bbaab"]
    lattice = Lattice(trie, words)
    weights = np.log(piece_probs)[lattice.piece]
    likelihoods = lattice.log_likelihoods(weights)
    posteriors = lattice.edge_posteriors(weights)

    for index, word in enumerate(words):
        paths = [
            (path, piece_probs[path].prod())
            for path in enumerate_segmentations(b" " + word)
        ]
        total = sum(prob for _, prob in paths)
        expected_counts = sum(
            np.bincount(path, minlength=len(PIECES)) * prob / total
            for path, prob in paths
        )
        word_mask = lattice.word == index
        assert likelihoods[index] == pytest.approx(math.log(total))
        assert np.bincount(
            lattice.piece[word_mask], posteriors[word_mask], len(PIECES)
        ) == pytest.approx(expected_counts)


def test_trains_only_on_labelled_documents_with_words(model):
    assert model.languages == ("de", "en", "ru")
    assert np.exp(model.log_probabilities.astype(float)).sum(axis=0) == pytest.approx(
        1, abs=1e-4
    )


def test_prediction_uses_full_text(spark, model):
    mostly_german = f"{prose('x', 500)} {prose('x', 5_000, 'de')}"
    texts = [mostly_german, prose("y", 9, "ru").upper(), "".join(SYLLABLES["ru"]) * 300]
    predictions = (
        identify_languages(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == ["de", "ru", "ru"]


def test_filters_out_unknown_scripts_and_unselected_languages(spark, model):
    docs = make_documents_df(
        spark,
        [prose("z", 5), prose("z", 5, "de"), "これは日本語の文章です", "4 2", None],
    )
    assert sorted(row.doc_id for row in filter_by_language(docs, model).collect()) == [
        0,
        1,
    ]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["de"]).collect()
    ] == [1]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # Ids 5 and 7 are held out because the CRC-32 of "5" and of "7" is 2 modulo 4.
    languages = ["de" if n in (5, 7) else "en" for n in range(8)]
    rows = [
        (n, prose(n, 40, language), language) for n, language in enumerate(languages)
    ]
    predictions = queries.predicted_languages(
        spark, write_corpus(tmp_path, rows)
    ).collect()
    assert {row.doc_id for row in predictions if row.held_out} == {5, 7}
    assert {row.lang_pred for row in predictions} == {"en"}


def test_held_out_accuracy_exceeds_threshold(spark, sample_corpus):
    predictions = queries.predicted_languages(spark, sample_corpus).toPandas()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{sample_corpus}/documents.parquet")
    )
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() > 0.98
