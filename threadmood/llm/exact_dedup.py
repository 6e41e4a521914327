"""Exact deduplication using a distributed exchange of Golomb-coded fingerprints.

1. Each partition sorts short fingerprints of its texts, splits them into ranges, and sends each
   compressed range to the task that owns it.
2. The owner replies to each message with a bitmap marking the fingerprints that occur more than once.
3. A text with a unique fingerprint is unique and never leaves its partition. Only the remaining
   texts, the duplicate candidates, are shuffled and compared byte for byte.

The method is from Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental
big data problems" (2013).
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    size,
    sort_array,
    struct,
)

from threadmood.llm import golomb
from threadmood.llm.arrays import segment_offsets, run_starts
from threadmood.llm.documents import select_texts, exclude_documents
from threadmood.llm.partitions import PinnedPartitions
from threadmood.llm.tasks import by_text_size, map_partitions, to_utf8_bytes
from threadmood.operators.skew import join_skewed
from threadmood.sources.files import create_small_dataframe
from threadmood.sources.scratch import materialize

FINGERPRINTS_PER_SHARD = 4_000_000
_MESSAGE_SCHEMA = "owner int, partition int, size long, code binary"
_SCREENED_SCHEMA = "text_sha256 string, suspect_text string, doc_ids array<long>"
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_REPEATED_SPACES = re.compile(b"  +")


def find_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group.

    Texts are compared after collapsing each run of ASCII whitespace to one space. Returns `doc_id`,
    `keep_id` (the smallest ID with that text), `group_size`, `kept` and `text_sha256` (of the
    normalised text). Null and empty texts match each other, but not whitespace-only texts. See the
    `documents` module for the handling of null and duplicate IDs, extra columns and empty inputs.

    `false_positive_rate` is the fraction of unique texts that are shuffled unnecessarily. It
    determines the fingerprint length and never affects the result.
    """
    screened_df = _screen_duplicate_candidates(select_texts(docs), false_positive_rate)
    is_candidate = col("suspect_text").isNotNull()
    group_keys = ["text_sha256", "suspect_text"]
    local_aggs = {
        "keep_id": array_min("doc_ids"),
        "group_size": size("doc_ids").cast("long"),
    }

    candidates_df = screened_df.filter(is_candidate)
    groups_df = candidates_df.groupBy(*group_keys).agg(
        F.min(local_aggs["keep_id"]).alias("keep_id"),
        F.sum(local_aggs["group_size"]).alias("group_size"),
    )
    verified_df = join_skewed(candidates_df, groups_df, group_keys, "left")
    return (
        verified_df.unionByName(
            screened_df.filter(~is_candidate).withColumns(local_aggs)
        )
        .withColumn("doc_id", explode("doc_ids"))
        .withColumn("kept", col("doc_id") == col("keep_id"))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with their columns unchanged."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~col("kept")))


def _screen_duplicate_candidates(
    texts_df: DataFrame, false_positive_rate: float
) -> DataFrame:
    """Group document IDs by text within each batch, retaining the text only for duplicate candidates."""
    spark = texts_df.sparkSession
    row_count = texts_df.count()
    if not row_count:
        return create_small_dataframe(spark, [], _SCREENED_SCHEMA)
    num_owners = max(
        spark.sparkContext.defaultParallelism, row_count // FINGERPRINTS_PER_SHARD
    )
    exchange = _FingerprintExchange(
        num_owners, range_size=int(row_count / false_positive_rate / num_owners) + 1
    )

    senders = PinnedPartitions(texts_df.withColumn("text", col("text").cast("binary")))
    reply_struct = struct("owner", "code", "bitmap")
    replies_df = (
        map_partitions(senders.rows, exchange.send, _MESSAGE_SCHEMA)
        .groupBy("owner")
        .applyInArrow(_add_duplicate_bitmaps, f"{_MESSAGE_SCHEMA}, bitmap binary")
        .groupBy("partition")
        .agg(
            F.sum("size").alias("size"),
            sort_array(collect_list(reply_struct)).alias("reply"),
        )
    )
    screened_df = map_partitions(
        senders.with_replies(replies_df), exchange.screen, _SCREENED_SCHEMA
    )
    return materialize(screened_df, "screened-texts")


@dataclass(frozen=True)
class _FingerprintExchange:
    """Sender side of the exchange. Each owner handles `range_size` consecutive fingerprints."""

    owners: int
    range_size: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Yield one message per owner. A fingerprint is sent at most twice, enough to flag a duplicate."""
        fingerprints = [
            self._fingerprints(map(_digest, _normalise_whitespace(b)))
            for b in by_text_size(batches)
        ]
        if not fingerprints:
            return
        distinct, counts = np.unique(np.concatenate(fingerprints), return_counts=True)
        owner_ids, values = np.divmod(distinct, self.range_size)
        starts = run_starts(owner_ids)
        capped_counts = np.minimum(counts, 2)
        values_by_owner = np.split(
            np.repeat(values, capped_counts), segment_offsets(capped_counts)[starts[1:]]
        )
        partition_ids = np.full(len(starts), TaskContext.get().partitionId())
        payloads = [golomb.encode(values) for values in values_by_owner]
        yield owner_ids[starts], partition_ids, np.add.reduceat(
            counts, starts
        ), payloads

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Flag duplicate candidates. Lookup is by fingerprint, so row order may differ from `send`."""
        for batch_index, batch in enumerate(by_text_size(batches)):
            if batch_index == 0:
                unique_fingerprints = self._cleared(batch["reply"][0].as_py())
            ids_by_text = defaultdict(list)
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), _normalise_whitespace(batch)
            ):
                ids_by_text[text].append(doc_id)
            digests = list(map(_digest, ids_by_text))
            fingerprints = self._fingerprints(digests)
            is_unique = (
                unique_fingerprints[np.searchsorted(unique_fingerprints, fingerprints)]
                == fingerprints
            )
            candidate_texts = [
                None if unique else text for text, unique in zip(ids_by_text, is_unique)
            ]
            yield [digest.hex() for digest in digests], candidate_texts, list(
                ids_by_text.values()
            )

    def _fingerprints(self, digests: Iterable[bytes]) -> np.ndarray:
        modulus = self.owners * self.range_size
        return np.fromiter(
            (int.from_bytes(digest, "big") % modulus for digest in digests), np.int64
        )

    def _cleared(self, replies: list[dict]) -> np.ndarray:
        """Return the sorted fingerprints not flagged as duplicates, then an out-of-range sentinel."""
        unique_chunks = []
        for reply in replies:
            fingerprints = (
                golomb.decode(reply["code"]) + reply["owner"] * self.range_size
            )
            duplicate_bits = np.unpackbits(
                np.frombuffer(reply["bitmap"], np.uint8), count=len(fingerprints)
            )
            unique_chunks.append(fingerprints[duplicate_bits == 0])
        return np.concatenate([*unique_chunks, [self.owners * self.range_size]])


def _normalise_whitespace(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (
        _REPEATED_SPACES.sub(b" ", text.translate(_WHITESPACE_TO_SPACES))
        for text in to_utf8_bytes(batch["text"])
    )


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def _add_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Add a bitmap to each message: one bit per fingerprint, set if it was sent more than once.

    The original message is returned with its bitmap, so senders hold no state that could be lost.
    """
    decoded = [golomb.decode(payload) for payload in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, segment_offsets([len(values) for values in decoded])[1:-1]
    )
    return messages.append_column(
        "bitmap", [[np.packbits(mask).tobytes() for mask in duplicate_masks]]
    )
