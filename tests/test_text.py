"""Tests for text cleaning and n-grams, using known cases and a pure-Python reference implementation."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession

from threadmood.functions import text
from threadmood.functions.ngrams import sanitize, term_bag
from threadmood.operators.bags import explode_bags, explode_terms
from threadmood.sources.files import create_small_dataframe

PARSE_CASES = {
    "Hello,  World!\nGood day to you.": "hello , world ! good day to you .",
    "": "",
    " a b\x1cc\x85d​e": "a b c de",
    "see http://a.com/x, ok": "see ok",
    "go www.a.org now": "go now",
    "http www. x": "http www . x",
    "www.http://a.com x": "www . x",
    "[link](https://a.com) here": "link here",
    "HTTP://A.COM x": "http : a . com x",
    "[deleted]": "deleted",
    "and/or this": "and/or this",
    "this and/or": "this andor",
    "this and/or http://a.com": "this and/or",
    "a/b/c d": "ab/c d",
    "a/t cat sat x": "a/t cat sat x",
    "so😂funny 😂 ÉtÉ aÉb x": "so😂funny t aéb x",
    "$3.50 &amp; 1,000%": "3 . 50 amp ; 1 , 000",
    "naïve café ok": "naïve caf ok",
    "a 'quoted' -word- well-known end-": "a quoted word well-known end-",
    "-op co-op x": "op co-op x",
    "Don't say I'm sure it's Bob's": "dont say im sure it's bobs",
    "bit's it'sy don't've": "bits itsy don't've",
    "rock'n'roll a'b'c'd": "rockn'roll ab'cd",
    "tis the ol way": "'tis the 'ol way",
    "tis tis tis tis tis": "'tis 'tis tis 'tis tis",
    "wait... what?!": "wait . . . what ? !",
    "yes - no": "yes - no",
    None: None,
}

TERM_BAG_CASES = {
    "": ["", "", ""],
    "?!": ["", "", ""],
    "hi": ["hi", "", ""],
    "hi there": ["hi", "there", "hi_there", ""],
    "a, b": ["a", "b", "", ""],
    "go go go": ["go", "go", "go", "go_go", "go_go", "go_go_go"],
    "yes - no": ["yes", "-", "no", "yes_-", "-_no", "yes_-_no"],
    "Oh! Good day all.": [
        "oh",
        "good",
        "day",
        "all",
        "good_day",
        "day_all",
        "good_day_all",
    ],
    None: None,
}

WORD_CHARS = frozenset(string.ascii_letters + string.digits + "_")


def apply(spark: SparkSession, expression: Column, texts: list) -> dict:
    df = create_small_dataframe(spark, zip(texts), "body string").repartition(2)
    return dict(df.select("body", expression).collect())


def find_word_end(chars: str, start: int) -> int:
    while chars[start : start + 1] in WORD_CHARS:
        start += 1
    return start


def reference_tokenize(raw: str) -> list[str]:
    words = raw.split()
    for url_prefix in ("http", "www."):
        words = [w[: w.index(url_prefix)] if url_prefix in w[:-1] else w for w in words]
    s = " ".join(words)

    def is_inside_word(i: int) -> bool:
        end = find_word_end(s, i + 1)
        return s[i - 1 : i] in WORD_CHARS and end > i + 1 and s[end : end + 1] == " "

    def is_at_word_boundary(i: int) -> bool:
        before, after = s[i - 1 : i], s[i + 1 : i + 2]
        return (before in " " and after in WORD_CHARS) or (
            before in WORD_CHARS and after == " "
        )

    s = "".join(
        c
        for i, c in enumerate(s)
        if c in WORD_CHARS or c in ".,;:!? '-" or is_inside_word(i)
    )
    s = "".join(
        c for i, c in enumerate(s) if not (c in "-'" and is_at_word_boundary(i))
    )

    cleaned, start = "", 0
    while start < len(s):
        stem_end = find_word_end(s, start)
        end = find_word_end(s, stem_end + 1)
        if start < stem_end < end - 1 and s[stem_end] == "'":
            cleaned += (
                s[start:end]
                if s[start:end] in text.CONTRACTIONS
                else s[start:end].replace("'", "")
            )
        else:
            end = max(stem_end, start + 1)
            cleaned += s[start:end]
        start = end

    for word in ("tis", "ol"):
        cleaned = "'" * cleaned.startswith(f"{word} ") + cleaned.replace(
            f" {word} ", f" '{word} "
        )
    return (
        "".join(f" {c} " if c in text.PUNCTUATION_MARKS else c for c in cleaned)
        .lower()
        .split()
    )


def reference_term_bag(raw: str) -> list[str]:
    tokens, bag = reference_tokenize(raw), []
    for size in (1, 2, 3):
        ngrams = (tokens[i : i + size] for i in range(len(tokens) - size + 1))
        bag += [
            "_".join(ngram)
            for ngram in ngrams
            if not set(ngram) & set(text.PUNCTUATION_MARKS)
        ] or [""]
    return bag


def test_parse_text_matches_known_cases(spark):
    assert apply(spark, text.parse_text("body"), list(PARSE_CASES)) == PARSE_CASES


def test_term_bag_matches_known_cases(spark):
    assert apply(spark, term_bag("body"), list(TERM_BAG_CASES)) == TERM_BAG_CASES


FRAGMENTS = [
    *"   ''--/.,!\n _aB7é😂",
    "http",
    "www.",
    "tis",
    " ol ",
    "don",
    "'t",
    "it's",
    "I",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(TEXT_STRATEGY, min_size=150, max_size=150))
def test_term_bag_matches_reference_implementation(spark, texts):
    assert apply(spark, term_bag("body"), texts) == {
        raw: reference_term_bag(raw) for raw in texts
    }


def test_long_texts_are_not_truncated(spark):
    texts = [
        "a" * 200_000 + "'s end",
        "x/" * 50_000 + "y z",
        "it's ol " * 20_000 + "end",
    ]
    assert apply(spark, term_bag("body"), texts) == {
        raw: reference_term_bag(raw) for raw in texts
    }


def test_term_bag_can_exclude_ngram_sizes_and_empty_term(spark):
    bags = apply(
        spark, term_bag("body", sizes=(1, 2), keep_empty=False), ["a b c", "a", ""]
    )
    assert bags == {"a b c": ["a", "b", "c", "a_b", "b_c"], "a": ["a"], "": []}


def test_sanitize_returns_four_strings(spark):
    cleaned = apply(spark, sanitize("body"), ["Oh! Good day", None])
    assert tuple(cleaned["Oh! Good day"]) == (
        "oh ! good day",
        "oh good day",
        "good_day",
        "",
    )
    assert tuple(cleaned[None]) == (None,) * 4


def test_drop_apostrophes_accepts_custom_contractions(spark):
    raw = "let's say it's so"
    assert (
        apply(spark, text.drop_apostrophes("body", ["let's"]), [raw])[raw]
        == "let's say its so"
    )
    assert (
        apply(spark, text.drop_apostrophes("body", []), [raw])[raw] == "lets say its so"
    )


def test_exploded_terms_match_term_bag(spark):
    df = create_small_dataframe(spark, zip(TERM_BAG_CASES), "body string")
    expected = sorted(
        (raw, term) for raw, bag in TERM_BAG_CASES.items() for term in bag or []
    )

    term_rows = explode_terms(df, "body").select("body", "term").collect()
    assert sorted(map(tuple, term_rows)) == [pair for pair in expected if pair[1]]

    bag_rows = explode_bags(df.withColumn("ngrams", term_bag("body")), "body").collect()
    assert sorted((row.body, row.term) for row in bag_rows) == expected
    assert sorted((r.body, r.term) for r in bag_rows if r.is_first) == sorted(
        set(expected)
    )


def test_contractions_match_expected_stems_and_suffixes():
    stems_by_suffix = {
        "t": "ain amn aren can couldn didn doesn don hadn hasn haven isn mightn mustn needn oughtn "
        "shan shouldn wasn weren won wouldn",
        "d": "he how i it she that there they we what where who why you",
        "ll": "he how i it she that they we what who you",
        "s": "he how it she somebody someone something that there what when where who why",
        "ve": "could i might must should they we wed what where who whod would you",
        "re": "there they we what who why you",
        "m": "i",
        "clock": "o",
        "all": "y",
    }
    expected = [
        f"{stem}'{suffix}"
        for suffix, stems in stems_by_suffix.items()
        for stem in stems.split()
    ]
    assert sorted(text.CONTRACTIONS) == sorted(expected)
