"""Tests for rule-based and context-based PII detection. All addresses and numbers are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import make_documents_df, write_corpus
from threadmood.llm import queries
from threadmood.llm.mentions import find_mentions, find_seeds
from threadmood.llm.pii import find_personal_data

FRAGMENTS = [
    *"@.-_+ (a0é",
    "b.c",
    "255",
    "256",
    "1.2.3",
    "+1 555",
    "4242 4242",
    "0000",
    "0255.",
]
SEED_TEXTS = [f"Please ring +1 202 555 01{n:02} today" for n in range(30)]


def collect_discovered_spans(spark, texts, **options):
    spans = (
        find_personal_data(make_documents_df(spark, texts), **options)
        .filter("NOT by_rule")
        .collect()
    )
    return {(row.kind, texts[row.doc_id][row.start : row.end]) for row in spans}


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_seeds_match_reference_regexes(text):
    assert set(find_seeds(text)) == {
        (*match.span(), kind)
        for kind, (pattern, is_valid) in plain.PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    }


def test_long_repetitive_input_is_scanned_in_linear_time():
    for fragment in ("7", "a", "a@", "1.", "+1", "(1"):
        assert all(
            mention.kind in (None, "ip")
            for mention in find_mentions(fragment * 200_000)
        )


def test_high_confidence_pattern_discovers_unseen_identifiers(spark):
    other_texts = [
        "😂 ring 555-0199 soon",
        "ring the bell",
        "It cost 1,250.00 in 2019-05-01.",
    ]
    assert collect_discovered_spans(spark, SEED_TEXTS + other_texts) == {
        ("phone", "555-0199")
    }


def test_discovered_identifiers_bootstrap_new_patterns(spark):
    local_numbers = [f"555-01{n}0" for n in range(8)]
    texts = [
        *SEED_TEXTS,
        *(f"{word} {n}" for n in local_numbers for word in ("ring", "fax")),
        "fax 555 0177",
    ]
    first_pass = {("phone", number) for number in local_numbers}
    assert (
        collect_discovered_spans(spark, texts, min_confidence=0.6, iterations=1)
        == first_pass
    )
    assert collect_discovered_spans(spark, texts, min_confidence=0.6) == first_pass | {
        ("phone", "555 0177")
    }


def test_duplicates_and_ambiguous_contexts_yield_no_discoveries(spark):
    duplicate_texts = ["ring +1 202 555 0100"] * 50 + ["ring 555-0199"]
    prefixes = "+1 202 555 011", "10.0.0.", "1999-"
    ambiguous_texts = [
        f"see {prefix}{digit}" for prefix in prefixes for digit in range(9)
    ]
    assert collect_discovered_spans(spark, duplicate_texts + ambiguous_texts) == set()


def test_report_lists_discovered_spans_but_counts_only_rule_matches(spark, tmp_path):
    rows = enumerate(
        ["ring 555-0199 or 4242424242424242@mail.example.org", *SEED_TEXTS]
    )
    report_df = queries.personal_data_spans(spark, write_corpus(tmp_path, rows))
    rule_spans = "email:17:50,card:17:33"
    expected = (
        0,
        1,
        0,
        1,
        0,
        plain.sha256(rule_spans),
        f"likely_phone:5:13,{rule_spans}",
    )
    assert tuple(report_df.filter("doc_id = 0").first()) == expected
