"""Tests for tokenization and sequence packing."""

import math
import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import make_documents_df, prose, read_texts
from threadmood.llm import queries
from threadmood.llm.packing import assemble_sequences, pack_pieces, plan_packing
from threadmood.llm.tokens import (
    DEFAULT_TOKENIZER,
    CachingEncoder,
    tokenize_into_pieces,
)
from threadmood.llm.vocabularies import WordCache, read_tokenizer_file
from threadmood.sources.files import create_small_dataframe

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0   　aé9.'s😂", "  ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(read_tokenizer_file(DEFAULT_TOKENIZER))


def reference_pack(lengths, capacity):
    """Pack pieces one at a time and return the sorted fill sizes of the sequences."""
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    fill_sizes = []
    while large_lengths:
        fill_sizes.append(large_lengths.pop(0))
        if paired_length := next(
            (length for length in large_lengths if fill_sizes[-1] + length <= capacity),
            0,
        ):
            large_lengths.remove(paired_length)
            fill_sizes[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [size for size in fill_sizes if size + length <= capacity]:
            fill_sizes[fill_sizes.index(max(candidates))] += length
        else:
            fill_sizes.append(length)
    return sorted(fill_sizes)


def get_contiguous_fill_sizes(placements):
    fill_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_sizes[sequence_id]
        fill_sizes[sequence_id] += length
    return sorted(fill_sizes.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_caching_encoder_matches_reference_tokenizer(encoder, texts):
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    encoded = [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ]
    assert encoded == list(map(plain.token_ids, texts))


def test_full_word_cache_stops_growing_and_returns_correct_values():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(bytes.upper, words),
        max_bytes=35,
    )
    for words in ([b"a"], [b"a", b"b", b"c"], [b"d", b"a"], [b"d"]):
        assert cache.look_up(pa.array(words)).to_pylist() == [
            word.upper() for word in words
        ]
    assert cache_misses == [b"a", b"b", b"c", b"d", b"d"]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_packing_plan_matches_reference_implementation(lengths):
    plan = plan_packing(Counter(lengths), 24)
    placements = []
    ranks = set()
    for slots in plan:
        for slot_index in range(slots.count):
            sequence_index, position = divmod(slot_index, slots.per_sequence)
            offset = slots.first_offset + position * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
            ranks.add((slots.length, slots.first_rank + slot_index))
    assert get_contiguous_fill_sizes(placements) == reference_pack(lengths, 24)
    assert ranks == {
        (size, rank) for size, n in Counter(lengths).items() for rank in range(n)
    }


def test_packing_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // (length + 7) for length in range(1, 2049)}
    plan = plan_packing(histogram, 2048)
    assert sum(slots.count for slots in plan) == sum(histogram.values())
    assert len(plan) < 20_000


def test_packed_sequences_round_trip_document_token_ids(spark):
    texts = {n: "a " * (n - 1) + "a" for n in (14, 15, 16, 31, 32)} | {
        0: None,
        1: prose(1, 40),
    }
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, texts), capacity=16), capacity=16
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.length == 16 or row.piece == 0
        )
        token_ids = struct.unpack_from(
            f"<{row.length}I", sequences[row.sequence_id], 4 * row.offset
        )
        tokens_by_doc[row.doc_id] += token_ids
    assert tokens_by_doc == {
        doc_id: [*plain.token_ids(text), 0] for doc_id, text in texts.items()
    }


def test_equal_length_pieces_pack_independently_of_partitioning(spark):
    rows = [(doc_id, 0, 5, "stale") for doc_id in range(3_000)]
    pieces_df = create_small_dataframe(
        spark, rows, "doc_id long, piece int, length long, offset string"
    )
    first, second = (
        pack_pieces(pieces_df.repartition(n), 16).collect() for n in (1, 7)
    )
    assert_same_rows(first, second)
    assert (
        get_contiguous_fill_sizes((row.sequence_id, row.offset, 5) for row in first)
        == [15] * 1_000
    )


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_pieces(
            create_small_dataframe(
                spark, [(1, 0, 17)], "doc_id long, piece int, length long"
            ),
            16,
        )


def test_sample_corpus_packing_is_near_optimal(spark, sample_corpus):
    rows = queries.packed_pieces(spark, sample_corpus).collect()
    assert_same_rows((row[:5] for row in rows), plain.pieces(read_texts(sample_corpus)))
    fill_sizes = get_contiguous_fill_sizes(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(fill_sizes) <= 2048
    assert len(fill_sizes) <= 1.005 * math.ceil(sum(fill_sizes) / 2048)
