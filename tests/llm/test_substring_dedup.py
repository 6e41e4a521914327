"""Tests for relative Lempel-Ziv substring deduplication against a sliding-window reference."""

import random

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import plain
from tests.llm.corpora import make_documents_df
from threadmood.llm import queries, queries_sql, substring_dedup, window_index
from threadmood.llm.substring_dedup import find_repeated_spans, remove_repeated_spans


@pytest.fixture(scope="module")
def texts():
    """Generate texts from a three-word vocabulary to get repeats of varied length and overlap."""
    rng = random.Random(5)
    doc_ids = rng.sample(range(-99, 99), 60)
    return {
        doc_id: " ".join(rng.choices(["a", "b", "A"], k=rng.randrange(90)))
        for doc_id in doc_ids
    }


@pytest.mark.parametrize("window, block", [(1, 3), (7, 1), (7, 5), (8, 256)])
def test_deduplication_is_independent_of_block_size(spark, texts, window, block):
    deduplicated_df = remove_repeated_spans(
        make_documents_df(spark, texts), window, block
    )
    assert_same_rows(
        deduplicated_df.collect(), plain.remove_duplicate_spans(texts, window)
    )


def test_deduplication_matches_reference_with_limited_index_fan_out(
    spark, texts, monkeypatch
):
    for name, value in {
        "TEXT_BYTES_PER_RANGE": 200,
        "_MIN_RANGES": 1,
        "_MAX_FAN_OUT": 3,
    }.items():
        monkeypatch.setattr(window_index, name, value)
    deduplicated_df = remove_repeated_spans(make_documents_df(spark, texts), 7, 5)
    assert_same_rows(deduplicated_df.collect(), plain.remove_duplicate_spans(texts, 7))


def test_every_factor_matches_an_earlier_source_span(spark, texts):
    factors = find_repeated_spans(make_documents_df(spark, texts), 7, 16).collect()
    assert factors
    for doc_id, start, end, source_id, source_start in factors:
        source_words = texts[source_id].split()[source_start:][: end - start]
        assert (
            texts[doc_id].split()[start:end] == source_words and len(source_words) >= 7
        )
        assert (source_id, source_start) < (doc_id, start)


def test_finds_repeated_span_across_factor_boundary(spark):
    docs_df = make_documents_df(spark, ["a b c d e", "c d e f g", "a b c d e f g h"])
    assert_same_rows(
        find_repeated_spans(docs_df, 4).collect(), [(2, 0, 5, 0, 0), (2, 2, 7, 1, 0)]
    )


def test_hash_collisions_do_not_produce_factors():
    words = np.array([1, 2, 3, 4, 1, 2])
    starts = np.array([0, 2, 3, 4])
    block_ends = [2, 6, 6, 6]
    factors = substring_dedup._factorise(
        words, starts, np.array(block_ends), np.zeros(4), 1, 2
    )
    assert list(factors) == [(3, 0, 2)]


def test_sample_corpus_matches_reference_sql(spark, sample_corpus):
    actual_df = queries.texts_without_repeats(spark, sample_corpus)
    assert_matches_sql(actual_df, queries_sql.TEXTS_WITHOUT_REPEATS, sample_corpus)
