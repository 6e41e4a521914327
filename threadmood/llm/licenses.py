"""Licence detection by matching ordered sequences of known sentences.

Each text is normalised, known sentences are replaced by their identifiers and all others by a dot,
and the resulting sequence is matched against ordered rules. The approach follows German, Manabe and
Inoue, "A sentence-matching method for automatic license identification of source code files" (2010).

Matching uses only built-in Spark functions and runs in the scan stage without a shuffle.
"""

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from threadmood.functions.binding import bind
from threadmood.llm.documents import select_texts
from threadmood.llm.license_rules import (
    CATEGORIES,
    PREFILTER_KEYWORDS,
    RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

MAX_SENTENCE_GAP = 4
_SENTENCE_END = r"""[.!?;:]["')\]”’]*+(?=\s|\z)|\r"""
_SEPARATORS = "[" + re.escape(string.punctuation) + r"\x20\t\x0b\f\xa0“”‘’–—]++"


def find_licenses(docs: DataFrame, max_gap: int = MAX_SENTENCE_GAP) -> DataFrame:
    """Return each document's `matches`, sorted distinct `licenses` and overall `category`.

    Each match has a `license`, its `category` and the matched `sentences` in text order. Up to
    `max_gap` unknown sentences or lines may separate two matched sentences. Case, punctuation,
    comment markers and line wrapping are ignored. Merely mentioning a licence is not a match.

    A document's category is the strictest among its licences. "All rights reserved" applies only if
    no licence is granted, because most licence texts begin with it. Texts without a match, including
    null and empty ones, get empty arrays and a null category. See the `documents` module for the
    handling of null and duplicate IDs, extra columns and empty inputs.
    """
    text = col("text")
    tag_sequence = bind(
        _normalise_text(text),
        lambda normalised: _tag_sentences(normalised, SENTENCE_PATTERNS, max_gap),
    )
    prefiltered_sequence = when(
        text.rlike(f"(?i){'|'.join(PREFILTER_KEYWORDS)}"), tag_sequence
    ).otherwise("")
    matches_df = select_texts(docs).select(
        "doc_id", _match_rules(prefiltered_sequence, RULES, max_gap).alias("matches")
    )

    precedence = [
        *(name for name in reversed(CATEGORIES) if name != RESERVED),
        RESERVED,
    ]
    matched_categories = F.filter(
        lit(precedence), lambda name: array_contains("matches.category", name)
    )
    return matches_df.withColumns(
        {
            "licenses": sort_array(array_distinct("matches.license")),
            "category": get(matched_categories, 0),
        }
    )


def _normalise_text(text: Column) -> Column:
    """Normalise to lower-case, space-separated words with a newline at each possible sentence boundary."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_replace(
        regexp_replace(lowercased, _SENTENCE_END, "\n"), _SEPARATORS, " "
    )
    return regexp_replace(concat(lit("\n"), words, lit("\n")), r" ?\n[ \n]*+", "\n")


def _tag_sentences(
    normalised: Column, sentence_patterns: Mapping[str, str], max_gap: int
) -> Column:
    """Build a tag sequence such as `..<bsd_grant>.<bsd_source>`, with a dot per unknown sentence."""
    # A sentence starts and ends at a newline, but may span several lines, e.g. when line-wrapped.
    multiline_patterns = {
        name: pattern.replace(" ", r"\s") for name, pattern in sentence_patterns.items()
    }
    combined_pattern = rf"\n(?:{'|'.join(multiline_patterns.values())})(?=\n)"

    def tag_sentence(gap: Column, sentence: Column) -> Column:
        unknown_count = least(regexp_count(gap, lit("\n")), lit(max_gap + 1))
        tags = (
            when(sentence.rlike(rf"\A\n(?:{pattern})\z"), f"<{name}>")
            for name, pattern in multiline_patterns.items()
        )
        return concat(repeat(lit("."), unknown_count), coalesce(*tags))

    matched_sentences = regexp_extract_all(normalised, lit(combined_pattern), 0)
    return array_join(
        zip_with(split(normalised, combined_pattern), matched_sentences, tag_sentence),
        "",
    )


def _match_rules(
    tag_sequence: Column, rules: Sequence[LicenseRule], max_gap: int
) -> Column:
    patterns = [_build_rule_pattern(rule, max_gap) for rule in rules]

    def build_match_struct(matched_span: Column) -> Column:
        matching_indices = (
            when(matched_span.rlike(rf"\A{pattern}\z"), index)
            for index, pattern in enumerate(patterns)
        )
        return bind(
            coalesce(*matching_indices),
            lambda rule_index: struct(
                get(lit([rule.license for rule in rules]), rule_index).alias("license"),
                get(lit([rule.category for rule in rules]), rule_index).alias(
                    "category"
                ),
                regexp_extract_all(matched_span, lit("<(.*?)>")).alias("sentences"),
            ),
        )

    return transform(
        regexp_extract_all(tag_sequence, lit("|".join(patterns)), 0), build_match_struct
    )


def _build_rule_pattern(rule: LicenseRule, max_gap: int) -> str:
    first, *rest = rule.sentences.split()
    subpatterns = (
        rf"(?:\.{{0,{max_gap}}}<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in rest
    )
    return f"<{re.escape(first)}>{''.join(subpatterns)}"
