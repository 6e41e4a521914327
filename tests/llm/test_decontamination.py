"""Tests for containment search against a brute-force comparison of all document-item pairs."""

import random

import pytest

from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import make_documents_df, prose
from threadmood.llm import decontamination
from threadmood.llm.decontamination import find_contamination
from threadmood.sources.files import create_small_dataframe

BENCHMARK_ITEMS = [
    (size, prose(size, size)) for size in (3, 5, 6, 14, 20, 21, 37, 70, 400)
]


def search(spark, texts, items, **options):
    benchmark_df = create_small_dataframe(spark, items, "item_id long, text string")
    return find_contamination(
        make_documents_df(spark, texts), benchmark_df, **options
    ).collect()


@pytest.fixture(scope="module")
def texts():
    """Generate texts with item excerpts above and below the threshold, split by filler text."""
    rng, texts = random.Random(8), {}
    for doc_id in range(300):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        excerpt = words[: round(len(words) * rng.uniform(0.6, 1.2))]
        split_at = rng.randrange(len(excerpt))
        texts[doc_id] = " ".join(
            [*excerpt[split_at:], prose(-doc_id, 300), *excerpt[: split_at + 4]]
        )
    return texts


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_matches_brute_force_reference(spark, texts, threshold):
    expected = list(plain.contamination(texts, BENCHMARK_ITEMS, threshold))
    assert 50 < len(expected) < len(texts)
    assert_same_rows(
        search(spark, texts, BENCHMARK_ITEMS, min_containment=threshold), expected
    )


def test_saturated_filter_does_not_change_results(
    spark, texts, monkeypatch, no_broadcast
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
    assert_same_rows(
        search(spark, texts, BENCHMARK_ITEMS),
        plain.contamination(texts, BENCHMARK_ITEMS),
    )


def test_ignores_case_and_punctuation_and_threshold_is_inclusive(spark):
    item = "a b c d e f g h i"
    texts = [
        "x A, b c d (e) f g H! x",
        "a b c d e f g x",
        "Yes!",
        "yes it is so indeed",
    ]
    matches = search(spark, texts, [(1, item), (2, item), (3, "yes")])
    assert_same_rows(matches, [(0, 1, 5, 4, 0.8), (0, 2, 5, 4, 0.8), (2, 3, 1, 1, 1.0)])


def test_sketches_exclude_template_shared_by_all_items(spark):
    items = [(n, f"{prose('template', 15)} {n} {prose(n, 30)}") for n in range(100)]
    items_df = create_small_dataframe(
        spark, [(bytes([n]), t) for n, t in items], "item binary, text string"
    )
    items_per_hash = (
        decontamination._build_sketches(items_df, 5, 0.8).groupBy("hash").count()
    )
    assert items_per_hash.filter("count > 1").isEmpty()
    texts = dict(enumerate([prose("template", 15), items[7][1]]))
    assert [row[:2] for row in search(spark, texts, items)] == [(1, 7)]
