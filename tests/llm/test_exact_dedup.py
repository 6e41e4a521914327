"""Tests for exact deduplication and its Golomb-coded fingerprint exchange."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import plain
from tests.llm.corpora import make_documents_df
from threadmood.llm import exact_dedup, golomb, queries, queries_sql


@given(st.lists(st.integers(0, 2**62), min_size=1))
def test_golomb_coding_round_trips(numbers):
    assert golomb.decode(golomb.encode(np.array(sorted(numbers)))).tolist() == sorted(
        numbers
    )


def test_encoded_bits_per_fingerprint_is_close_to_log2_of_mean_gap():
    values = np.unique(np.random.default_rng(0).integers(2**10 * 50_000, size=50_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.7


@pytest.mark.parametrize("false_suspect_rate", [1e-6, 50])
def test_fingerprint_collisions_do_not_change_results(spark, false_suspect_rate):
    texts = {n: "hot  text" if n % 3 == 0 else f"text\t{n % 400}" for n in range(600)}
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, texts), false_suspect_rate
    )
    assert_same_rows(result_df.collect(), plain.exact_groups(texts))


def test_only_candidate_texts_are_shuffled_once_per_partition(spark):
    texts = ["hot text" if n % 3 == 0 else f"text {n}" for n in range(3_000)]
    screened_df = exact_dedup._screen_duplicate_candidates(
        make_documents_df(spark, texts).repartition(5), 1e-9
    )
    candidates = screened_df.filter("suspect_text IS NOT NULL").collect()
    assert [row.suspect_text for row in candidates] == ["hot text"] * 5
    assert screened_df.count() == 2_000 + 5


def test_finds_duplicates_across_arrow_batches_in_one_partition(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    texts = ["twice", *(f"text {n}" for n in range(7)), "twice"]
    screened_df = exact_dedup._screen_duplicate_candidates(
        make_documents_df(spark, texts).coalesce(1), 1e-9
    )
    candidates = screened_df.filter("suspect_text IS NOT NULL").collect()
    assert sorted(doc_id for row in candidates for doc_id in row.doc_ids) == [0, 8]


def test_matches_reference_sql_on_sample_corpus(spark, sample_corpus):
    result_df = queries.exact_duplicate_groups(spark, sample_corpus)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS, sample_corpus)
