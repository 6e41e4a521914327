"""Load public tokenizer files and cache per-word results."""

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def read_tokenizer_file(name: str, directory: str | None = None) -> str:
    """Read a file from `directory`, which defaults to the `TOKENIZER_DIR` environment variable.

    The file only needs to exist on the machine that submits the job.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class WordCache:
    """Cache of the bytes that `compute` returns for each word, limited to `max_bytes` in total.

    There is no eviction: a full cache stops adding entries. Frequent words tend to be seen first.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int = 24 * 2**20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = self._results = pa.array([], pa.binary())

    def look_up(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Return the result for each word, computing cache misses. `words` must be distinct."""
        words, result_indices = words.cast(pa.binary()), np.full(len(words), -1)
        hits = pc.index_in(self._words, words)
        result_indices[hits.drop_null()] = np.flatnonzero(hits.is_valid())
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        computed = pa.array(list(self._compute(new_words.to_pylist())), pa.binary())
        results = pa.concat_arrays([self._results, computed])
        if self._words.nbytes + new_words.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(result_indices).cast(pa.large_binary())
