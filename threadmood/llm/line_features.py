"""Language-independent numeric features for each line of a text."""

import string
from collections.abc import Iterable

import numpy as np

from threadmood.llm.arrays import segment_offsets, segment_ids, run_starts
from threadmood.llm.words import WordBatch

_COMMON_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _COMMON_PUNCTUATION,
    "!",
    "".join(sorted(set(string.punctuation) - set(_COMMON_PUNCTUATION + "!"))),
)
# Added to ratio denominators as smoothing, so a short line like "No." does not get a high uppercase ratio.
_PADDING_CHARACTERS, _PADDING_WORDS = 24, 4
_FEATURES_PER_LINE = 14
FEATURE_COUNT = 3 * _FEATURES_PER_LINE


class LineBatch:
    """The non-blank lines of a batch of texts, flattened into one sequence."""

    def __init__(self, texts: Iterable[bytes]):
        lines_by_text = [
            [
                (line_number, line)
                for line_number, line in enumerate(text.split(b"\n"))
                if line.strip()
            ]
            for text in texts
        ]
        self.per_text = np.array([len(lines) for lines in lines_by_text], np.int64)
        self.numbers = np.array(
            [line_number for lines in lines_by_text for line_number, _ in lines],
            np.int64,
        )
        self._words = WordBatch(line for lines in lines_by_text for _, line in lines)
        self._bytes = np.frombuffer(self._words.buffer, np.uint8)
        self._bounds = self._words.offsets[self._words.bounds]
        # Length in characters, with one space between words. UTF-8 continuation bytes are not counted.
        self.lengths = self._count((self._bytes & 0xC0) != 0x80) - 1

    def features(self) -> np.ndarray:
        """Return one row per line: its own features, then those of the previous and next lines.

        The first and last lines of a text use their own features in place of the missing neighbour's.
        """
        line_features = self._measures()
        line_ids = np.arange(len(self.numbers))
        text_offsets = segment_offsets(self.per_text)
        text_ids = segment_ids(self.per_text)
        previous_line_ids = np.maximum(line_ids - 1, text_offsets[text_ids])
        next_line_ids = np.minimum(line_ids + 1, text_offsets[text_ids + 1] - 1)
        return np.hstack(
            [
                line_features,
                line_features[previous_line_ids],
                line_features[next_line_ids],
            ]
        )

    def _measures(self) -> np.ndarray:
        words = self._words
        word_ids = words.ids.astype(np.int64)
        line_ids = segment_ids(words.counts)
        previous_word_ids = np.roll(word_ids, 1)
        previous_word_ids[words.bounds[:-1]] = -1
        word_feature_counts = (
            words.sum_by_text(words.lengths <= 3),
            words.sum_by_text(words.lengths == 1),
            words.sum_by_text(word_ids == previous_word_ids),
            self._count_repeats(line_ids, word_ids),
            self._count_repeats(
                line_ids, (word_ids * 0x9E3779B1 + previous_word_ids) & 0xFFFFFFFF
            ),
        )
        num_chars = self.lengths + _PADDING_CHARACTERS
        num_words = words.counts + _PADDING_WORDS
        return np.column_stack(
            [
                *(
                    self._count_class(char_class) / num_chars
                    for char_class in _CHARACTER_CLASSES
                ),
                *(count / num_words for count in word_feature_counts),
                np.log(num_chars),
                np.log(num_chars / num_words),
                np.isin(
                    self._bytes[self._bounds[:-1]],
                    list(string.ascii_lowercase.encode()),
                ),
                np.isin(self._bytes[self._bounds[1:] - 2], list(b'.?"')),
            ]
        )

    def _count(self, mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, self._bounds[:-1], dtype=np.int32)

    def _count_class(self, char_class: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in char_class for byte in range(256))
        positions = np.flatnonzero(
            np.frombuffer(self._words.buffer.translate(lookup_table), bool)
        )
        return np.diff(np.searchsorted(positions, self._bounds))

    def _count_repeats(self, line_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Count the words in each line whose 32-bit value already occurred earlier in that line."""
        keys = np.sort(line_ids << 32 | values)
        distinct_counts = np.bincount(
            keys[run_starts(keys)] >> 32, minlength=len(self.numbers)
        )
        return self._words.counts - distinct_counts
