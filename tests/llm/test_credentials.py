"""Tests for detecting and linking credential parts. All keys, passwords and hosts are fake."""

import random

import pytest

from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import make_documents_df, write_corpus
from threadmood.llm import credentials, queries

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP01" * 2
FAKE_SECRET_KEY = "madeUpKey9" * 4
LINKED_CASES = {
    f"é😂 {FAKE_ACCESS_KEY_ID} and {FAKE_SECRET_KEY}": {
        ("access", FAKE_ACCESS_KEY_ID),
        ("key", FAKE_SECRET_KEY),
    },
    "user=ann\npwd: 'hunt3r'": {("user", "user=ann"), ("password", "pwd: 'hunt3r")},
    "Server=db.example;Password=s3c!x": {
        ("endpoint", "Server=db.example"),
        ("password", "Password=s3c!x"),
    },
    "10.1.2.3:5432 token=abcdefgh": {
        ("endpoint", "10.1.2.3:5432"),
        ("assign", "token=abcdefgh"),
    },
    "pg://ann:hunt3r@db.example/x": {
        ("endpoint", "pg://ann:hunt3r@db.example/x"),
        ("user", "//ann"),
        ("password", ":hunt3r@"),
    },
    f"user=ann{' ' * 256}pwd=hunt3r": {
        ("user", "user=ann"),
        ("password", "pwd=hunt3r"),
    },
}
UNLINKED_CASES = {
    FAKE_SECRET_KEY: set(),
    f"{FAKE_SECRET_KEY} pwd=hunt3r": set(),
    "user=ann at https://example.org/": set(),
    "user=ann password=${PASSWORD}": set(),
    f"user=ann{' ' * 257}pwd=hunt3r": set(),
    "[one]\nuser=ann\n[two]\npwd=hunt3r": set(),
    f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": {("access", FAKE_ACCESS_KEY_ID)},
    f"{FAKE_ACCESS_KEY_ID} {'word' * 10}": {("access", FAKE_ACCESS_KEY_ID)},
}


@pytest.fixture(scope="module")
def spans(spark):
    texts = [*LINKED_CASES, *UNLINKED_CASES]
    rows = credentials.find_credentials(make_documents_df(spark, texts)).collect()
    return {
        text: [row for row in rows if row.doc_id == n] for n, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    "text", LINKED_CASES | UNLINKED_CASES, ids=lambda text: text[:24]
)
def test_low_confidence_parts_require_nearby_counterpart_in_same_scope(spans, text):
    actual = [(row.kind, text[row.start : row.end]) for row in spans[text]]
    assert sorted(actual) == sorted((LINKED_CASES | UNLINKED_CASES)[text])
    assert all(row.linked == (text in LINKED_CASES) for row in spans[text])


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    fragments = [*"\"':= \n😂x", "Token", "API_KEY", "apikey", "ſecret"]
    fragments += ["passwd=", "secret:", "AKIA"]
    fragments += ["abcd", "0123456789abcdef", "1234567", "MADEUP", "user=ann"]
    rng = random.Random(9)
    texts = {n: "".join(rng.choices(fragments, k=150)) for n in range(400)}
    expected = list(plain.compute_span_digests(texts, plain.SECRET_RULES))
    assert all(sum(row[column] for row in expected) > 10 for column in (1, 2, 3))
    report_df = queries.credential_spans(spark, write_corpus(tmp_path, texts.items()))
    assert_same_rows(report_df.drop("spans").collect(), expected)


def test_links_many_parts_without_all_pairs_comparison(spark):
    spans_df = credentials.find_credentials(
        make_documents_df(spark, ["user=ann pwd=hunt3r " * 10_000])
    )
    assert spans_df.where("linked").count() == 20_000


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark):
    docs = make_documents_df(spark, [FAKE_SECRET_KEY])
    for df in (credentials._parts(docs), credentials.find_credentials(docs)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            name in plan for name in ("Python", "Pandas", "Arrow", "NestedLoop")
        )
