"""Deduplicate substrings by relative Lempel-Ziv parsing against all earlier text.

A document's reference is all the text before it: documents with smaller ids and its own earlier
words. That text is split into overlapping blocks and indexed, and each block is joined with the
reference blocks it shares a window with. The block is then factorised greedily: a factor is the
longest run of words that also starts earlier in one of those blocks, compared word by word.

A greedy factor can end inside a passage duplicated from another source, so parsing resumes at the
first window that crosses the factor's end rather than at the end itself.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list

from threadmood.llm.documents import select_texts
from threadmood.llm.tasks import find_group_starts, map_groups, map_texts, to_utf8_bytes
from threadmood.llm.window_index import reference_blocks
from threadmood.llm.words import WordBatch
from threadmood.operators.skew import join_skewed
from threadmood.session import preferring
from threadmood.sources.scratch import materialize

WINDOW_WORDS = 20
BLOCK_WINDOWS = 256
_BLOCK_KEYS = ["doc_id", "block"]
_SOURCE_KEYS = ["source_id", "source_block"]
_FACTORS_SCHEMA = "doc_id long, start long, end long, source_id long, source_start long"
# Each step writes roughly corpus-sized shuffle files, which are unused once it is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_repeated_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Return the repeated spans (factors) of at least `window_words` words. They may overlap.

    Words `[start, end)` of `doc_id` match an earlier occurrence at `source_start` in `source_id`.
    Together, the factors cover every window that has an earlier occurrence. Words are split on
    ASCII whitespace and are not normalised. `block_windows` controls the block layout and where
    factors are split, but not which words they cover.
    """
    return _find_factors(select_texts(docs), window_words, block_windows)


def remove_repeated_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Return each document's `n_words`, `n_removed` and remaining `text`, joined by single spaces.

    Spans are detected on the original input, so only the first occurrence of a passage is kept.
    Null, empty and blank texts have no words. A text shorter than a window keeps all its words,
    even if it is a duplicate. See the `documents` module for how null and duplicate ids, extra
    columns and empty input are handled.
    """
    texts = select_texts(docs)
    factors = _find_factors(texts, window_words, block_windows)
    spans = factors.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_words long, n_removed long, text string"
    return map_texts(texts.join(spans, "doc_id", "left"), _remove_spans, schema)


def _find_factors(texts: DataFrame, window_words: int, block_windows: int) -> DataFrame:
    with preferring(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        pairs = materialize(
            reference_blocks(texts, window_words, block_windows), "reference-blocks"
        )
        # Also pair each block with itself. That row sorts last because its sources are earlier.
        all_pairs = pairs.union(pairs.select(*_BLOCK_KEYS, *_BLOCK_KEYS)).distinct()
        extract_blocks = partial(
            _extract_blocks, window_words=window_words, block_windows=block_windows
        )
        blocks = map_texts(
            texts, extract_blocks, "source_id long, source_block long, text binary"
        )
        pairs_with_text = join_skewed(
            all_pairs, blocks, _SOURCE_KEYS, "left", left_keys=pairs
        )
        parse = partial(_parse, window_words=window_words)
        return materialize(
            map_groups(
                pairs_with_text, _BLOCK_KEYS, _SOURCE_KEYS, parse, _FACTORS_SCHEMA
            ),
            "factors",
        )


def _extract_blocks(
    batch: pa.RecordBatch, window_words: int, block_windows: int
) -> Iterator[Sequence]:
    words = WordBatch(to_utf8_bytes(batch["text"]))
    doc_indices, start, end = words.windows(window_words, every=block_windows)
    end = np.minimum(end + block_windows - 1, words.bounds[doc_indices + 1])
    yield batch["doc_id"].take(doc_indices), start - words.bounds[doc_indices], list(
        words.spell(start, end)
    )


def _parse(batch: pa.RecordBatch, window_words: int) -> Iterator[Sequence]:
    words = WordBatch(to_utf8_bytes(batch["text"]))
    windows = words.windows(window_words)
    hashes = words.hash(windows)
    starts = windows.start
    block_ends = words.bounds[windows.text + 1]
    window_offsets = np.searchsorted(windows.text, np.arange(batch.num_rows + 1))

    factors = []
    for first_row, end_row in pairwise(
        [*find_group_starts(batch, _BLOCK_KEYS), batch.num_rows]
    ):
        group_start, target_start, group_end = window_offsets[
            [first_row, end_row - 1, end_row]
        ]
        group = slice(group_start, group_end)
        group_factors = _factorise(
            words.ids,
            starts[group],
            block_ends[group],
            hashes[group],
            target_start - group_start,
            window_words,
        )
        factors += [
            (group_start + target, group_start + source, length)
            for target, source, length in group_factors
        ]

    target, source, length = np.array(factors, np.int64).reshape(-1, 3).T
    doc_ids = batch["source_id"].to_numpy()
    doc_offsets = batch["source_block"].to_numpy() - words.bounds[:-1]
    start, source_start = (
        starts[idx] + doc_offsets[windows.text[idx]] for idx in (target, source)
    )
    yield doc_ids[windows.text[target]], start, start + length, doc_ids[
        windows.text[source]
    ], source_start


def _factorise(
    word_ids: np.ndarray,
    starts: np.ndarray,
    block_ends: np.ndarray,
    hashes: np.ndarray,
    target_start: int,
    window_words: int,
) -> Iterator[tuple[int, int, int]]:
    """Greedily parse the windows from `target_start` onwards against all earlier windows.

    Yields each factor's starting window index, its source window index and its length in words.
    """
    hash_order = np.argsort(hashes, kind="stable")
    rank = np.empty_like(hash_order)
    rank[hash_order] = np.arange(len(hash_order))
    first_match_rank = np.searchsorted(hashes[hash_order], hashes[target_start:])
    candidates = target_start + np.flatnonzero(first_match_rank < rank[target_start:])

    while len(candidates):
        window = candidates[0]
        sources = hash_order[first_match_rank[window - target_start] : rank[window]]
        suffix = word_ids[starts[window] : block_ends[window]]
        positions = starts[sources, None] + np.arange(len(suffix))
        is_match = (word_ids.take(positions, mode="clip") == suffix) & (
            positions < block_ends[sources, None]
        )
        lengths = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
        longest = lengths.argmax()
        if lengths[longest] >= window_words:
            yield window, sources[longest], lengths[longest]
        candidates = candidates[
            candidates > window + max(lengths[longest] - window_words, 0)
        ]


def _remove_spans(batch: pa.RecordBatch) -> Iterator[Sequence]:
    rows = []
    for text, spans in zip(to_utf8_bytes(batch["text"]), batch["spans"].to_pylist()):
        words, kept_words, cursor = text.split(), [], 0
        for start, end in sorted(spans or ()):
            kept_words += words[cursor:start]
            cursor = max(cursor, end)
        kept_words += words[cursor:]
        rows.append((len(words), len(words) - len(kept_words), b" ".join(kept_words)))
    yield batch["doc_id"], *zip(*rows)
