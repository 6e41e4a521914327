"""Test every query on nulls, empty and long texts, duplicates, name collisions and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import BENCHMARK, EDGE_CASE_TEXTS
from threadmood.llm import queries

REFERENCE_IMPLEMENTATIONS = {
    queries.packed_pieces: plain.pieces,
    queries.simhash_components: plain.simhash_groups,
    queries.exact_duplicate_groups: plain.exact_groups,
    queries.personal_data_spans: lambda texts: plain.compute_span_digests(
        texts, plain.PII_RULES
    ),
    queries.credential_spans: lambda texts: plain.compute_span_digests(
        texts, plain.SECRET_RULES
    ),
    queries.benchmark_matches: lambda texts: plain.contamination(texts, BENCHMARK),
    queries.texts_without_repeats: lambda texts: (
        (*counts, plain.sha256(deduped_text))
        for *counts, deduped_text in plain.remove_duplicate_spans(texts)
    ),
}
ALL_QUERIES = [
    *REFERENCE_IMPLEMENTATIONS,
    queries.document_licenses,
    queries.predicted_languages,
    queries.quality_scores,
]
BLANK_DOC_IDS = (-5, 0, 1, 2)


def parametrize_queries(query_fns):
    return pytest.mark.parametrize("query", query_fns, ids=lambda query: query.__name__)


def run_all_queries(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(lambda q=query: q(spark, data_dir).toArrow())
            for query in ALL_QUERIES
        }


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_corpus):
    return run_all_queries(spark, odd_corpus)


@pytest.fixture(scope="module")
def on_no_rows(spark, empty_corpus):
    return run_all_queries(spark, empty_corpus)


def index_by_doc_id(future):
    rows = future.result().to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(EDGE_CASE_TEXTS)
    return {row["doc_id"]: row for row in rows}


@parametrize_queries(REFERENCE_IMPLEMENTATIONS)
def test_edge_cases_match_reference_implementation(on_odd_rows, query):
    expected = list(REFERENCE_IMPLEMENTATIONS[query](EDGE_CASE_TEXTS))
    columns = list(on_odd_rows[query].result().to_pydict().values())
    assert_same_rows(zip(*columns[: len(expected[0])]), expected)


@parametrize_queries(ALL_QUERIES)
def test_empty_input_returns_empty_result_with_same_schema(
    on_odd_rows, on_no_rows, query
):
    empty = on_no_rows[query].result()
    non_empty = on_odd_rows[query].result()
    assert empty.num_rows == 0
    assert (empty.schema.names, empty.schema.types) == (
        non_empty.schema.names,
        non_empty.schema.types,
    )


def test_detects_license_only_in_document_with_notice(on_odd_rows):
    rows = index_by_doc_id(on_odd_rows[queries.document_licenses])
    actual = {
        doc_id: (row["licenses"], row["category"]) for doc_id, row in rows.items()
    }
    assert actual == dict.fromkeys(EDGE_CASE_TEXTS, ("", None)) | {
        10: ("MIT", "permissive")
    }


def test_language_is_undetermined_only_for_texts_without_letters(on_odd_rows):
    for doc_id, row in index_by_doc_id(
        on_odd_rows[queries.predicted_languages]
    ).items():
        if doc_id in (*BLANK_DOC_IDS, 4):
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        else:
            assert row["lang_pred"] in ("en", "de") and 0 <= row["score"] <= 1


def test_blank_texts_have_zero_quality_score(on_odd_rows):
    rows = index_by_doc_id(on_odd_rows[queries.quality_scores])
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows.values())
    assert {rows[doc_id]["score"] for doc_id in BLANK_DOC_IDS} == {0}
    assert rows[6]["score"] == pytest.approx(rows[2**62]["score"])
