"""Bin-pack document pieces into as few training sequences as possible.

Pieces longer than a third of the capacity are paired by greedy matching, since no sequence can hold
three of them. The remaining pieces are placed with best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram. The
plan's size depends only on the capacity, and the plan is global rather than per shard. Each piece
is then mapped to a slot by its rank among the pieces of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from threadmood.llm.tokens import MAX_SEQUENCE_LENGTH
from threadmood.sources.files import create_small_dataframe
from threadmood.sources.scratch import materialize

PIECES_PER_SHARD = 200_000
_MIN_SHARDS = 256


class SlotRange(NamedTuple):
    """Assigns `count` equal-length pieces, from `first_rank`, evenly to consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """`count` consecutive sequences, each with free space for `gap` more token ids."""

    gap: int
    first: int
    count: int


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and an `offset` within it.

    Offsets are contiguous from 0. Existing `sequence_id` and `offset` columns are replaced, and all
    other columns pass through. Ties in length are broken by a hash of `doc_id` and `piece`, so the
    result does not depend on partitioning. Empty input produces empty output.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not between 1 and {capacity} ids long"
        )
    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan = create_small_dataframe(
        pieces.sparkSession, plan_packing(histogram, capacity), schema
    )

    ranked = _rank_within_length(materialized, max(histogram.values(), default=0))
    slot_index = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    assigned = ranked.join(broadcast(plan), "length").filter(
        slot_index.between(0, col("count") - 1)
    )
    sequence_index = call_function("div", slot_index, per_sequence)
    return assigned.select(
        "row.*",
        (col("first_sequence") + sequence_index).alias("sequence_id"),
        (col("first_offset") + slot_index % per_sequence * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `lengths`."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _rank_within_length(pieces: DataFrame, max_pieces_per_length: int) -> DataFrame:
    """Rank the pieces of each length from 0, sharding the window to avoid skew on common lengths."""
    num_shards = max(_MIN_SHARDS, max_pieces_per_length // PIECES_PER_SHARD)
    shard = pmod(xxhash64("doc_id", "piece"), lit(num_shards)).alias("shard")
    sharded = pieces.select("length", shard, struct("*").alias("row"))
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - col(
        "count"
    )
    shard_offsets = (
        sharded.groupBy("length", "shard").count().withColumn("before", offset)
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("before") + row_number().over(shard_window) - 1
    return sharded.join(shard_offsets, ["length", "shard"]).select(
        "length", rank.alias("rank"), "row"
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute slot ranges from a histogram that maps each length to its piece count.

    Each length adds at most three sequence layouts, and a sequence holds fewer than
    `sqrt(2 * capacity)` distinct lengths, so the plan size is bounded for any number of pieces.
    """
    planner = _PackingPlanner(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        planner.match_longest(large_lengths)
    for length in sorted(histogram, reverse=True):
        while planner.waiting[length]:
            planner.fill_tightest_gap(length)
    return planner.slots


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.slots: list[SlotRange] = []
        self.waiting = Counter(histogram)
        self._histogram = histogram
        self._capacity = capacity
        self._by_gap: list[_SequenceRange] = []
        self._opened = 0

    def match_longest(self, large_lengths: list[int]) -> None:
        """Pair the longest unassigned pieces with the longest large pieces that fit with them."""
        longest = large_lengths[-1]
        num_fitting = bisect_right(large_lengths, self._capacity - longest)
        if num_fitting == len(large_lengths) and self.waiting[longest] == 1:
            num_fitting -= 1
        lengths = (
            [longest, large_lengths[num_fitting - 1]] if num_fitting else [longest]
        )
        count = min(self.waiting[length] // lengths.count(length) for length in lengths)
        sequences = self._open(count)
        for length in lengths:
            sequences = self._put(sequences, length, 1)
            if not self.waiting[length]:
                large_lengths.remove(length)
        insort(self._by_gap, sequences)

    def fill_tightest_gap(self, length: int) -> None:
        """Fill the best-fit gap in bulk, since it stays the best fit after each piece is added."""
        best_fit_index = bisect_left(self._by_gap, (length,))
        if best_fit_index < len(self._by_gap):
            gap, first, count = self._by_gap.pop(best_fit_index)
        else:
            gap, first, count = self._open(
                -(-self.waiting[length] // (self._capacity // length))
            )
        per_sequence = min(gap // length, self.waiting[length])
        num_used = min(count, self.waiting[length] // per_sequence)
        insort(
            self._by_gap,
            self._put(_SequenceRange(gap, first, num_used), length, per_sequence),
        )
        if num_used < count:
            insort(
                self._by_gap, _SequenceRange(gap, first + num_used, count - num_used)
            )

    def _open(self, count: int) -> _SequenceRange:
        self._opened += count
        return _SequenceRange(self._capacity, self._opened - count, count)

    def _put(
        self, sequences: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        gap, first, count = sequences
        rank = self._histogram[length] - self.waiting[length]
        self.slots.append(
            SlotRange(
                length,
                rank,
                count * per_sequence,
                first,
                per_sequence,
                self._capacity - gap,
            )
        )
        self.waiting[length] -= count * per_sequence
        return _SequenceRange(gap - length * per_sequence, first, count)
