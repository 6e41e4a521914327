"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from threadmood.llm.components import connected_components
from threadmood.llm.documents import select_texts, exclude_documents
from threadmood.llm.hamming_join import find_hamming_edges
from threadmood.llm.tasks import map_texts, to_utf8_bytes
from threadmood.llm.words import LOWERCASE_TABLE, WordBatch
from threadmood.operators.skew import join_skewed
from threadmood.sources.scratch import materialize

SHINGLE_SIZE = 4
MAX_DISTANCE = 4
_SEED = 42
_MAX_SHINGLES_PER_CHUNK = np.iinfo(np.uint16).max


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's 64-bit `fingerprint` and `component_id`.

    A fingerprint bit is set if it is set in the XXH64 of more than half of the text's shingles, so
    a tie gives 0. Shingles are ASCII case-insensitive, and a text shorter than `shingle_words`
    forms a single shingle. Null, empty and blank texts get fingerprint 0, which is matched like any
    other.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest document id in the connected component. See the `documents` module for how null and
    duplicate ids, extra columns and empty input are handled.
    """
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = materialize(
        map_texts(
            select_texts(docs), fingerprint_batch, "doc_id long, fingerprint long"
        ),
        "simhashes",
    )
    # Deduplicate by fingerprint so that any number of exact duplicates enter the join as one node.
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes"
    )
    roots = connected_components(find_hamming_edges(nodes, max_distance))
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    labelled = join_skewed(fingerprints, components, "fingerprint", "left")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the smallest id in each component, with its columns unchanged."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return exclude_documents(
        docs, components.filter(col("doc_id") != col("component_id"))
    )


def _compute_fingerprints(
    batch: pa.RecordBatch, shingle_words: int
) -> Iterator[Sequence]:
    words = WordBatch(
        text.translate(LOWERCASE_TABLE) for text in to_utf8_bytes(batch["text"])
    )
    shingles = words.shingles(shingle_words)
    bounds = np.searchsorted(shingles.text, np.arange(batch.num_rows + 1))
    bit_counts = np.zeros((batch.num_rows, 64), np.int64)
    for doc_index, (first, end) in enumerate(pairwise(bounds.tolist())):
        for start in range(first, end, _MAX_SHINGLES_PER_CHUNK):
            chunk = slice(start, min(start + _MAX_SHINGLES_PER_CHUNK, end))
            shingle_bytes = words.spell(shingles.start[chunk], shingles.end[chunk])
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingle_bytes, repeat(_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
            bit_counts[doc_index] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    majority = 2 * bit_counts > np.diff(bounds)[:, None]
    yield batch["doc_id"], np.packbits(majority, bitorder="little").view("<i8")
