"""Hash index of sliding word windows, used to find the earlier blocks that a text block duplicates.

A block is a fixed number of consecutive windows in one document, identified by the document id and
its starting word offset. There is roughly one window per word, so entries are not shuffled as
individual rows. Instead, each batch of texts packs its distinct window hashes into one message per
hash range. This limits skew: a window shared by most documents adds only one entry per batch.

A very large corpus needs so many ranges that the messages would be tiny. In that case the shuffle
is multi-stage: messages go to coarse ranges first, where they are partially merged and then
repartitioned into finer ranges.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from threadmood.llm.arrays import segment_ids, positions_by_value, run_starts
from threadmood.llm.tasks import find_group_starts, map_groups, map_texts, to_utf8_bytes
from threadmood.llm.words import WordBatch

TEXT_BYTES_PER_RANGE = 8 * 2**20
_MIN_RANGES = 512
_MAX_FAN_OUT = 4096
_MESSAGES_SCHEMA = "range long, hashes binary, blocks binary, repeats binary"
_PAIRS_SCHEMA = "doc_id long, block long, source_id long, source_block long"


class _IndexEntries(NamedTuple):
    """Distinct `hashes`, the earliest block for each, and the duplicate pairs found so far.

    Each column of `blocks` is a (document id, block offset) key. Each column of `repeats` holds two
    such keys: the duplicate block and its source.
    """

    hashes: np.ndarray
    blocks: np.ndarray
    repeats: np.ndarray


def reference_blocks(
    rows: DataFrame, window_words: int, block_windows: int
) -> DataFrame:
    """Map each `doc_id` and `block` to the `source_id` and `source_block` of its duplicate windows.

    A source contains an earlier window with the same 64-bit hash, and may be the block itself. Each
    window references at most one source, which bounds the number of sources per block. With `n`
    windows, a hash collision gives a window the wrong source with probability `n / 2**64`.
    """
    total_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    target_ranges = max(_MIN_RANGES, total_bytes // TEXT_BYTES_PER_RANGE)
    ranges = min(target_ranges, _MAX_FAN_OUT)
    emit_fn = partial(
        _emit_window_hashes,
        window_words=window_words,
        block_windows=block_windows,
        ranges=ranges,
    )
    # Sort all inputs so that batching is deterministic. A retried task must produce the same
    # batches, because some ranges may already have read the first attempt's messages.
    messages_df = map_texts(
        rows.sortWithinPartitions("doc_id"), emit_fn, _MESSAGES_SCHEMA
    )
    while ranges < target_ranges:
        num_salts = math.ceil(target_ranges / ranges)
        ranges *= min(num_salts, _MAX_FAN_OUT)
        salted_df = messages_df.withColumn(
            "share", pmod(xxhash64("blocks"), lit(num_salts))
        )
        combine_fn = partial(_combine_messages, ranges=ranges)
        messages_df = map_groups(
            salted_df,
            ["range", "share"],
            ["blocks", "hashes"],
            combine_fn,
            _MESSAGES_SCHEMA,
        )
    return map_groups(
        messages_df, ["range"], [], _resolve_block_pairs, _PAIRS_SCHEMA
    ).distinct()


def _emit_window_hashes(
    batch: pa.RecordBatch, window_words: int, block_windows: int, ranges: int
) -> Iterator[Sequence]:
    words = WordBatch(to_utf8_bytes(batch["text"]))
    windows = words.windows(window_words)
    hashes = words.hash(windows)
    word_offset = windows.start - words.bounds[windows.text]
    is_block_start = word_offset % block_windows == 0
    block_idx = np.cumsum(is_block_start) - 1
    block_keys = np.array(
        [
            batch["doc_id"].to_numpy()[windows.text[is_block_start]],
            word_offset[is_block_start],
        ]
    )

    first_idx = _first_occurrence_indices(hashes)
    is_first = first_idx == np.arange(len(hashes))
    pairs = np.divmod(
        np.unique((block_idx * len(hashes) + block_idx[first_idx])[~is_first]),
        len(hashes) or 1,
    )
    duplicates = np.vstack([block_keys[:, indices] for indices in pairs])
    yield _partition_entries(
        _IndexEntries(hashes[is_first], block_keys[:, block_idx[is_first]], duplicates),
        ranges,
    )


def _combine_messages(batch: pa.RecordBatch, ranges: int) -> Iterator[Sequence]:
    return (
        _partition_entries(entries, ranges)
        for entries in _merge_message_groups(batch, ["range", "share"])
    )


def _resolve_block_pairs(batch: pa.RecordBatch) -> Iterator[Sequence]:
    return (
        tuple(entries.repeats) for entries in _merge_message_groups(batch, ["range"])
    )


def _partition_entries(entries: _IndexEntries, ranges: int) -> Sequence:
    """Build one message per non-empty hash range, passing resolved pairs through round-robin."""
    hashes, blocks, duplicates = entries
    range_ids = (((hashes >> 32) * ranges) >> 32).astype(np.min_scalar_type(ranges))
    by_range = positions_by_value(range_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    return (
        [int(range_ids[indices[0]]) for indices in by_range],
        [hashes[indices].tobytes() for indices in by_range],
        [_compress_columns(blocks[:, indices], compressor) for indices in by_range],
        [
            _compress_columns(duplicates[:, i :: len(by_range)], compressor)
            for i in range(len(by_range))
        ],
    )


def _merge_message_groups(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[_IndexEntries]:
    """Merge each group of messages, pairing blocks with the earliest block that shares a hash."""
    decompressor = zstandard.ZstdDecompressor()
    for start, end in pairwise([*find_group_starts(batch, keys), batch.num_rows]):
        messages = batch.slice(start, end - start).to_pydict()
        hashes = np.frombuffer(b"".join(messages["hashes"]), np.uint64)
        blocks = np.hstack(
            [_decompress_columns(data, 2, decompressor) for data in messages["blocks"]]
        )
        duplicates = [
            _decompress_columns(data, 4, decompressor) for data in messages["repeats"]
        ]
        # A document emits each hash only once, so sorting by its id puts the earliest entry first.
        doc_order = np.argsort(blocks[0], kind="stable")
        hashes = hashes[doc_order]
        blocks = blocks[:, doc_order]
        first_idx = _first_occurrence_indices(hashes)
        is_duplicate = first_idx != np.arange(len(first_idx))
        duplicates.append(
            np.vstack([blocks[:, is_duplicate], blocks[:, first_idx[is_duplicate]]])
        )
        yield _IndexEntries(
            hashes[~is_duplicate],
            blocks.compress(~is_duplicate, axis=1),
            np.hstack(duplicates),
        )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    first_idx = np.empty_like(order)
    first_idx[order] = np.minimum.reduceat(order, starts)[
        segment_ids(np.diff(starts, append=len(order)))
    ]
    return first_idx


def _compress_columns(
    columns: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress integers after splitting them into byte planes, as the high bytes rarely vary."""
    byte_planes = np.ascontiguousarray(columns, "<i8").view(np.uint8).reshape(-1, 8).T
    return compressor.compress(byte_planes.tobytes())


def _decompress_columns(
    data: bytes, num_fields: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    byte_planes = np.frombuffer(decompressor.decompress(data), np.uint8).reshape(8, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<i8").reshape(num_fields, -1)
