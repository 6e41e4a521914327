"""N-gram extraction from token arrays. N-grams never span punctuation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    concat,
    flatten,
    get,
    lit,
    struct,
    transform,
    when,
)

from threadmood.functions import ColumnOrName
from threadmood.functions.binding import bind
from threadmood.functions.text import PUNCTUATION_MARKS, tokenize

NGRAM_NAMES = {1: "unigrams", 2: "bigrams", 3: "trigrams"}
NGRAM_SIZES = tuple(NGRAM_NAMES)


def mask_punctuation(tokens: ColumnOrName) -> Column:
    """Replace each punctuation token with null."""
    return transform(
        tokens, lambda token: when(~lit(PUNCTUATION_MARKS).contains(token), token)
    )


def ngram_at(words: Column, start: Column, size: int) -> Column:
    """Join `size` words with `_`, beginning at index `start`; null if any is masked or missing.

    `words` is the output of `mask_punctuation`.
    """
    parts = [get(words, start)]
    for offset in range(1, size):
        parts += [lit("_"), get(words, start + offset)]
    return concat(*parts)


def _build_ngrams(words: Column, size: int) -> Column:
    if size == 1:
        return array_compact(words)
    return array_compact(
        transform(words, lambda _, start: ngram_at(words, start, size))
    )


def ngram_lists(tokens: ColumnOrName, sizes: Sequence[int] = NGRAM_SIZES) -> Column:
    """Return one n-gram array per size, smallest first, preserving text order and duplicates."""
    return bind(
        mask_punctuation(tokens),
        lambda words: array(*(_build_ngrams(words, n) for n in sorted(sizes))),
    )


def ngrams(tokens: ColumnOrName, size: int) -> Column:
    """Return the n-grams of one size, preserving text order and duplicates."""
    return ngram_lists(tokens, [size])[0]


def flatten_ngram_lists(ngram_arrays: Column) -> Column:
    """Flatten `ngram_lists` output, adding an empty term per empty array to mark a short text."""

    # A text with no n-grams of one size has none of a larger size, so empty arrays come last.
    def flatten_and_pad(arrays: Column) -> Column:
        n_empty = F.size(F.filter(arrays, lambda terms: F.size(terms) == 0))
        return concat(flatten(arrays), array_repeat(lit(""), n_empty))

    return bind(ngram_arrays, flatten_and_pad)


def term_bag(
    text: ColumnOrName, sizes: Sequence[int] = NGRAM_SIZES, keep_empty: bool = True
) -> Column:
    """Convert raw text to the bag of n-grams used as classifier input; null for null text."""
    ngram_arrays = ngram_lists(tokenize(text), sizes)
    return flatten_ngram_lists(ngram_arrays) if keep_empty else flatten(ngram_arrays)


def format_ngram_columns(ngram_arrays: Column) -> list[Column]:
    """Format `ngram_lists` output as space-joined `unigrams`, `bigrams` and `trigrams` columns."""
    return [
        array_join(ngram_arrays[i], " ").alias(name)
        for i, name in enumerate(NGRAM_NAMES.values())
    ]


def sanitize(text: ColumnOrName) -> Column:
    """Convert raw text to a struct of `parsed`, `unigrams`, `bigrams` and `trigrams` strings."""

    def to_struct(tokens: Column) -> Column:
        parsed = array_join(tokens, " ").alias("parsed")
        return bind(
            ngram_lists(tokens),
            lambda arrays: struct(parsed, *format_ngram_columns(arrays)),
        )

    return bind(tokenize(text), to_struct)
