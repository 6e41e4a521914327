"""Normalize comment text into lowercase word and punctuation tokens.

Word characters are ASCII letters, digits and the underscore. Each step can be used alone;
`normalize` applies them in the order used to build the classifiers' vocabulary.
"""

import re
import string
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
)

from threadmood.functions import ColumnOrName, as_column

PUNCTUATION_MARKS = ".,;:!?"

# English contractions that keep their apostrophe. Matching is case-sensitive.
CONTRACTIONS = tuple("""
    ain't amn't aren't can't could've couldn't didn't doesn't don't hadn't hasn't haven't he'd
    he'll he's how'd how'll how's i'd i'll i'm i've isn't it'd it'll it's might've mightn't must've
    mustn't needn't o'clock oughtn't shan't she'd she'll she's should've shouldn't somebody's
    someone's something's that'd that'll that's there'd there're there's they'd they'll they're
    they've wasn't we'd we'll we're we've wed've weren't what'd what'll what're what's what've
    when's where'd where's where've who'd who'll who're who's who've whod've why'd why're why's
    won't would've wouldn't y'all you'd you'll you're you've
    """.split())

# Elided words that are written with a leading apostrophe.
ELISIONS = ("tis", "ol")

# Both character classes list their characters explicitly. Java compiles that to a lookup table,
# whereas a union of ranges causes executor thread contention and can run ten times slower.
_WHITESPACE = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"
_SYMBOL = f"[^{string.ascii_letters}{string.digits}_{PUNCTUATION_MARKS} '-]"


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of Unicode whitespace with one space, and trim both ends."""
    # Fast path: cheap checks skip printable ASCII and single spaces, which are nearly all input.
    pattern = f"[^!-~](?:(?=[^!-~])|(?<! ))(?<={_WHITESPACE}){_WHITESPACE}*"
    return trim(regexp_replace(text, pattern, " "))


def strip_links(text: ColumnOrName) -> Column:
    """Remove URLs starting with `http`, then `www.`, up to the next space, even mid-word."""
    return regexp_replace(regexp_replace(text, "http[^ ]+", ""), r"www\.[^ ]+", "")


def strip_symbols(text: ColumnOrName) -> Column:
    """Remove everything except word characters, `PUNCTUATION_MARKS`, spaces, apostrophes and hyphens.

    The last symbol inside a word is kept if a space follows the word, as in `and/or this`.
    """
    inside_word = r"(?<=\w).\w++ "
    return regexp_replace(text, f"(?s)(?={_SYMBOL})(?!{inside_word}).", "")


def trim_word_edges(text: ColumnOrName) -> Column:
    """Remove a word's leading hyphen or apostrophe, and a trailing one followed by a space."""
    leading = r"(?<![^ ].)(?=\w)"
    trailing = r"(?<=\w.)(?= )"
    return regexp_replace(text, f"[-'](?:{leading}|{trailing})", "")


def drop_apostrophes(text: ColumnOrName, keep: Sequence[str] = CONTRACTIONS) -> Column:
    """Remove the apostrophe from each `extract_apostrophe_forms` match that is not in `keep`."""
    allowlist = "|".join(map(re.escape, keep)) or "(?!)"
    # Matches start at the apostrophe, so the allowlist is only checked there. They also consume an
    # apostrophe right after the form, which would otherwise start an overlapping match.
    keep_pattern = rf"('\w++(?<=(?<!\w)(?:{allowlist}))'?)"
    drop_pattern = r"'(\w++'?)"
    return regexp_replace(
        text, rf"(?=')(?<=\w)(?:{keep_pattern}|{drop_pattern})", "$1$2"
    )


def mark_elisions(text: ColumnOrName) -> Column:
    """Add a leading apostrophe to any of the `ELISIONS` that is followed by a space."""
    for word in ELISIONS:
        text = replace(text, lit(f" {word} "), lit(f" '{word} "))
    return regexp_replace(text, f"^(?:{'|'.join(ELISIONS)}) ", "'$0")


CLEANING_STEPS = (
    collapse_whitespace,
    strip_links,
    strip_symbols,
    trim_word_edges,
    drop_apostrophes,
    mark_elisions,
    lower,
)


def normalize(text: ColumnOrName, steps: Sequence[Callable] = CLEANING_STEPS) -> Column:
    """Apply the cleaning steps in order. They are case-sensitive because lowercasing runs last."""
    return reduce(lambda cleaned, step: step(cleaned), steps, as_column(text))


def split_tokens(text: ColumnOrName) -> Column:
    """Split on spaces, treating each of the `PUNCTUATION_MARKS` as a separate token."""
    return array_remove(
        split(regexp_replace(text, f"[{PUNCTUATION_MARKS}]", " $0 "), " "), ""
    )


def tokenize(text: ColumnOrName) -> Column:
    """Normalize raw text and split it into word and punctuation tokens; null for null text."""
    return split_tokens(normalize(text))


def parse_text(text: ColumnOrName) -> Column:
    """Tokenize raw text and join the tokens with single spaces."""
    return array_join(tokenize(text), " ")


def extract_apostrophe_forms(text: ColumnOrName) -> Column:
    """Extract non-overlapping matches of the form `word'word`, from left to right."""
    return regexp_extract_all(text, lit(r"(?<!\w)\w++'\w++"), 0)


def drop_non_ascii(text: ColumnOrName) -> Column:
    """Remove all non-ASCII characters without inserting a replacement."""
    return regexp_replace(text, r"[^\x00-\x7f]+", "")
