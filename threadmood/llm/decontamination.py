"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct shingles found in the document.
Unlike Jaccard similarity, it does not decrease when the document is much longer than the item.

Items are partitioned by shingle count, in powers of two, and sketched by their smallest shingle
hashes. A partition's sketch length slightly exceeds the number of missing shingles allowed for its
largest item. A document is a candidate if it misses no more sketch hashes than are allowed for the
whole item, so there are no false negatives. Candidates are then verified on the exact shingles.

Shingles shared by many items, such as those of a question template, are added to a sketch last.
Otherwise every document containing that phrase would be paired with all of those items.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sha2,
    shiftright,
    unhex,
)

from threadmood.llm.arrays import positions_by_value
from threadmood.llm.documents import valid_utf8_text, select_texts, exclude_documents
from threadmood.llm.tasks import map_texts, to_utf8_bytes
from threadmood.llm.words import WordBatch, make_space_table
from threadmood.operators.skew import join_skewed
from threadmood.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
_EXTRA_SKETCH_HASHES = 3
_ITEMS_PER_TEMPLATE = 8
_MAX_FILTER_WORDS = 2**21
_PUNCTUATION_TO_SPACES = make_space_table(string.punctuation)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Find pairs of a document and a `benchmark` item (`item_id`, `text`) meeting `min_containment`.

    Returns `doc_id`, `item_id`, the item's `n_shingles`, `n_shared` and `containment`. Case and
    ASCII punctuation are ignored. A text shorter than `shingle_words` forms a single shingle, so
    such an item only matches a document with the same words. Null and empty texts match nothing.
    Benchmark rows are deduplicated, and an item without an id is reported with a null `item_id`.
    See `documents` for the handling of null and duplicate document ids, extra columns and empty
    tables.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    benchmark_df = benchmark.select(
        "item_id", valid_utf8_text().alias("text")
    ).distinct()
    benchmark_df = materialize(
        benchmark_df.withColumn("item", unhex(sha2("text", 256))), "benchmark"
    )
    items = benchmark_df.select("item", "text").distinct()

    index = _build_sketches(items, shingle_words, min_containment)
    candidate_docs = _find_candidates(select_texts(docs), index, shingle_words)
    hits = join_skewed(
        candidate_docs.select("doc_id", explode("hashes").alias("hash")), index, "hash"
    )
    counts = hits.groupBy("doc_id", "item", "needed").count()
    candidates = materialize(counts.filter(col("count") >= col("needed")), "candidates")

    pairs = join_skewed(
        candidates, items.withColumnRenamed("text", "item_text"), "item"
    )
    pairs = pairs.join(candidate_docs, "doc_id").select(
        "doc_id", "item", "item_text", "text"
    )
    count_shared = partial(_count_shared_shingles, shingle_words=shingle_words)
    scored = map_texts(
        pairs, count_shared, "doc_id long, item binary, n_shingles long, n_shared long"
    )
    scored = scored.withColumn("containment", col("n_shared") / col("n_shingles"))
    matches = scored.filter(col("containment") >= min_containment)
    return join_skewed(
        matches, benchmark_df.drop("text"), "item", left_keys=candidates
    ).select("doc_id", "item_id", "n_shingles", "n_shared", "containment")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the documents that contain no benchmark item, with their columns unchanged."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, shingle_words, min_containment)
    )


def _normalise_texts(column: pa.Array) -> list[bytes]:
    return [
        text.translate(_PUNCTUATION_TO_SPACES)
        for text in to_utf8_bytes(pc.utf8_lower(column))
    ]


def _shingle_hashes(
    column: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source text index and non-negative hash of each shingle."""
    words = WordBatch(_normalise_texts(column))
    shingles = words.shingles(shingle_words)
    return shingles.text, (words.hash(shingles) >> 1).view(np.int64)


def _distinct_hashes(items: pa.RecordBatch, shingle_words: int) -> Iterator[Sequence]:
    text_idx, hashes = np.unique(_shingle_hashes(items["text"], shingle_words), axis=1)
    yield items["item"].take(text_idx), np.bincount(text_idx)[text_idx], hashes


def _build_sketches(
    items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return one row per `item` and sketch `hash`, with the number of hits `needed` to match."""

    def allowed_misses(n_shingles: Column) -> Column:
        return n_shingles - greatest(ceil(n_shingles * min_containment - 1e-6), lit(1))

    hash_batch = partial(_distinct_hashes, shingle_words=shingle_words)
    hashes = materialize(
        map_texts(items, hash_batch, "item binary, size long, hash long"), "item-hashes"
    )
    with_counts = join_skewed(hashes, hashes.groupBy("hash").count(), "hash", "left")
    clamped_count = greatest(col("count"), lit(_ITEMS_PER_TEMPLATE))
    rank = row_number().over(Window.partitionBy("item").orderBy(clamped_count, "hash"))

    partition_size = F.pow(2, ceil(log2("size"))).cast("long")
    sketch_length = least(
        allowed_misses(partition_size) + _EXTRA_SKETCH_HASHES, col("size")
    )
    min_hits = sketch_length - allowed_misses(col("size"))
    sketches = with_counts.withColumn("place", rank).filter(
        col("place") <= sketch_length
    )
    return materialize(
        sketches.select("item", min_hits.alias("needed"), "hash"), "sketches"
    )


def _find_candidates(
    rows: DataFrame, index: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the documents that pass the index's Bloom filter, along with the passing hashes.

    Prefiltering avoids shuffling the text of any other document.
    """
    bloom_filter = rows.sparkSession.sparkContext.broadcast(_build_bloom_filter(index))

    def probe(batch: pa.RecordBatch) -> Iterator[Sequence]:
        text_idx, hashes = _shingle_hashes(batch["text"], shingle_words)
        filter_words = bloom_filter.value[
            (hashes >> 18) & (len(bloom_filter.value) - 1)
        ]
        for shift in (0, 6, 12):
            passed = np.flatnonzero((filter_words >> ((hashes >> shift) & 63)) & 1)
            text_idx, hashes, filter_words = (
                text_idx[passed],
                hashes[passed],
                filter_words[passed],
            )
        hashes_per_doc = [
            np.unique(hashes[positions]) for positions in positions_by_value(text_idx)
        ]
        yield *batch.take(np.unique(text_idx)).columns, hashes_per_doc

    candidate_docs = map_texts(
        rows, probe, "doc_id long, text string, hashes array<long>"
    )
    return materialize(candidate_docs, "suspect-documents")


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of at most 16 MB, setting three bits of one word per hash.

    An oversized benchmark sends more false positives to the join but does not change the result.
    """
    n_words = min(8 << index.count().bit_length(), _MAX_FILTER_WORDS)
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in (0, 6, 12))
    )
    word_idx = shiftright("hash", 18).bitwiseAND(n_words - 1).alias("word")
    nonzero_words = index.groupBy(word_idx).agg(bit_or(bitmask).alias("bits")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _count_shared_shingles(
    pairs: pa.RecordBatch, shingle_words: int
) -> Iterator[Sequence]:
    def iter_shingles(text: bytes) -> Iterator[bytes]:
        words = WordBatch([text])
        _, start, end = words.shingles(shingle_words)
        return words.spell(start, end)

    shingle_counts, shared_counts = [], []
    for item, text in zip(
        _normalise_texts(pairs["item_text"]), _normalise_texts(pairs["text"])
    ):
        item_shingles = set(iter_shingles(item))
        shingle_counts.append(len(item_shingles))
        shared_counts.append(len(item_shingles.intersection(iter_shingles(text))))
    yield pairs["doc_id"], pairs["item"], shingle_counts, shared_counts
