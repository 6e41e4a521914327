"""Vectorized n-gram extraction and scoring of Arrow batches of normalized text, run on executors."""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Terms and their positions use roughly 50 times the memory of the input text.
_SLICE_BYTES = 3 * 2**20


def build_term_bags(
    texts: pa.Array, punctuation: str, sizes: Sequence[int]
) -> pa.ListArray:
    """Compute the equivalent of `term_bag` for non-null texts already processed by `normalize`."""
    for mark in punctuation[1:]:
        texts = pc.replace_substring(texts, mark, punctuation[0])
    phrases = pc.split_pattern(texts, punctuation[0])
    tokens = pc.split_pattern(phrases.flatten(), " ")
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    word_phrase_ids = tokens.value_parent_indices().filter(is_word).to_numpy()
    word_row_ids = phrases.value_parent_indices().to_numpy()[word_phrase_ids]

    terms, row_id_arrays = [], []
    for size in sorted(sizes):
        n_windows = max(len(words) - size + 1, 0)
        in_same_phrase = word_phrase_ids[:n_windows] == word_phrase_ids[size - 1 :]
        shifted_words = (
            [words.slice(offset, n_windows) for offset in range(size)]
            if n_windows
            else [words[:0]]
        )
        ngram_row_ids = word_row_ids[:n_windows][in_same_phrase]
        rows_without_ngrams = np.flatnonzero(
            np.bincount(ngram_row_ids, minlength=len(texts)) == 0
        )
        terms.append(
            pc.binary_join_element_wise(*shifted_words, "_").filter(in_same_phrase)
        )
        terms.append(pa.repeat("", len(rows_without_ngrams)))
        row_id_arrays += [ngram_row_ids, rows_without_ngrams]
    row_ids = np.concatenate(row_id_arrays)
    offsets = np.append(0, np.bincount(row_ids).cumsum()).astype(np.int32)
    terms_by_row = pa.concat_arrays(terms).take(np.argsort(row_ids, kind="stable"))
    return pa.ListArray.from_arrays(offsets, terms_by_row)


def known_terms(
    bags: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, vocabulary index) pairs as two parallel arrays."""
    term_indices = pc.index_in(bags.flatten(), vocabulary)
    row_ids = bags.value_parent_indices().filter(term_indices.is_valid()).to_numpy()
    packed_pairs = np.sort(row_ids << 32 | term_indices.drop_null().to_numpy())
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def compute_text_log_odds(
    texts: pa.Array,
    punctuation: str,
    sizes: Sequence[int],
    vocabulary: pa.Array,
    coefficients: Mapping[str, np.ndarray],
) -> pa.StructArray:
    """Score normalized texts, returning `ngrams`, `known_terms` and log-odds per coefficient set."""

    def score_chunk(chunk: pa.Array) -> pa.StructArray:
        bags = build_term_bags(chunk, punctuation, sizes)
        row_ids, term_indices = known_terms(bags, vocabulary)
        n_known = np.bincount(row_ids, minlength=len(chunk)).astype(np.int32)
        columns = {"ngrams": bags, "known_terms": n_known}
        # Add the intercept first so that floating-point rounding matches `Classifier.log_odds`.
        row_ids = np.append(np.arange(len(chunk)), row_ids)
        term_indices = np.append(np.full(len(chunk), -1), term_indices)
        for name, weights in coefficients.items():
            columns[name] = np.bincount(row_ids, weights[term_indices])
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return map_in_chunks(score_chunk, texts)


def map_in_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func` to the texts in chunks of a few megabytes, treating nulls as empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // _SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return pa.concat_arrays(
        [func(texts[start:end]) for start, end in pairwise(boundaries)]
    )
