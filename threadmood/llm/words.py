"""Store the words of a batch of texts in one contiguous buffer for vectorized NumPy operations."""

import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from threadmood.llm.arrays import segment_offsets, segment_ids, positions_in_segment

LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# Any odd base has an inverse modulo 2**64. This one is the golden ratio's fractional part.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def make_space_table(characters: str) -> bytes:
    """Build a `bytes.translate` table that maps the given ASCII characters to spaces."""
    return bytes.maketrans(characters.encode(), b" " * len(characters))


def to_binary_array(buffer: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of `buffer` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(buffer),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class WordSpans(NamedTuple):
    """Spans of consecutive words: text index, start word index and exclusive end word index."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


class WordBatch:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch."""

    def __init__(self, texts: Iterable[bytes]):
        counts, normalized_texts = [], []
        for text in texts:
            words = text.split()
            counts.append(len(words))
            words.append(b"")
            normalized_texts.append(b" ".join(words))
        self.counts = np.array(counts, np.int64)
        self.bounds = segment_offsets(self.counts)
        # Every word in the buffer is followed by exactly one space.
        self.buffer = b"".join(normalized_texts)
        space_offsets = np.flatnonzero(np.frombuffer(self.buffer, np.uint8) == ord(" "))
        self.offsets = np.concatenate([[0], space_offsets + 1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return np.diff(self.offsets) - 1

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return to_binary_array(self.buffer, self.offsets).dictionary_encode()

    @cached_property
    def ids(self) -> np.ndarray:
        """The index of each word in `distinct`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def distinct(self) -> list[bytes]:
        return [
            word[:-1]
            for word in self._encoded.dictionary.to_numpy(zero_copy_only=False)
        ]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        sums = np.zeros(len(self.counts))
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=float
        )
        return sums

    def windows(self, width: int, every: int = 1) -> WordSpans:
        """Return the sliding windows of `width` words in each text, with a stride of `every`."""
        return self._runs(
            np.maximum((self.counts - width) // every + 1, 0), width, every
        )

    def shingles(self, width: int) -> WordSpans:
        """Return the sliding windows, plus one span per non-empty text shorter than `width`."""
        return self._runs(np.maximum(self.counts - width + 1, self.counts > 0), width)

    def _runs(
        self, spans_per_text: np.ndarray, width: int, every: int = 1
    ) -> WordSpans:
        text_idx = segment_ids(spans_per_text)
        start = self.bounds[text_idx] + positions_in_segment(spans_per_text) * every
        return WordSpans(
            text_idx, start, np.minimum(start + width, self.bounds[text_idx + 1])
        )

    def spell(self, start: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Return the words of each non-empty span, joined by single spaces."""
        slices = map(
            slice, self.offsets[start].tolist(), (self.offsets[end] - 1).tolist()
        )
        return map(self.buffer.__getitem__, slices)

    def hash(self, spans: WordSpans) -> np.ndarray:
        """Return an unsigned 64-bit hash of each span, at a cost independent of the span's width.

        This is a polynomial rolling hash over the word hashes, and is stable across batches.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct), np.uint64
        )
        powers = np.cumprod(np.full(len(self), _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(np.full(len(self), _INVERSE_HASH_BASE, np.uint64))
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(word_hashes[self.ids] * powers, out=prefix_sums[1:])
        return (prefix_sums[spans.end] - prefix_sums[spans.start]) * inverse_powers[
            spans.start
        ]
