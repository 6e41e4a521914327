"""Hamming-distance self-join of 64-bit fingerprints using pairwise traversal of a binary trie.

The traversal descends pairs of nodes, accumulates the differing bits on their paths, and prunes a
pair once the count exceeds the maximum distance. The top of the trie, where a node holds too many
fingerprints for one task, is traversed with Spark joins. The rest is traversed within tasks, one
subtrie pair at a time.

Almost no pairs can be pruned near the root, so the bits are split into blocks. Fingerprints within
distance `d` match in all but `d` blocks, and one trie is built per combination of matching blocks.
Those blocks form the prefix of the trie's paths and must match exactly.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from threadmood.llm.components import union_components
from threadmood.llm.tasks import find_group_starts, map_groups
from threadmood.operators.skew import join_skewed
from threadmood.sources.scratch import materialize

FINGERPRINTS_PER_PAIR = 8192
_TARGET_SUBTRIE_SIZE = 128
_MAX_TRIE_COUNT = 100
_BITS_PER_DESCENT = 4
_PAIRS_PER_STEP = 2**17
_NODE_KEYS = ["trie", "prefix"]
_PAIR_KEYS = ["trie", "depth", "left", "right"]


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    pair_size: int = FINGERPRINTS_PER_PAIR,
) -> DataFrame:
    """Return edges from a `node` to a smaller `root` that connect fingerprints within `max_distance`.

    The edges have the same connected components as the full set of matching pairs.
    `fingerprints_df` has one `node` per distinct `fingerprint`. Each task returns a spanning forest
    of the pairs it finds, so dense clusters produce few edges. No task holds a subtrie pair with
    more than `pair_size` fingerprints.
    """
    if not 0 <= max_distance < 32 or pair_size < 2:
        raise ValueError("max_distance must be from 0 to 31, and pair_size at least 2")
    num_blocks = _block_count(fingerprints_df.count(), max_distance)
    paths = posexplode(
        array(*_permute_fingerprint(col("fingerprint"), num_blocks, max_distance))
    )
    members_df = fingerprints_df.select("node", paths.alias("trie", "path"))
    prefix_bits = _shared_bits(num_blocks, max_distance)
    pairs_df = reduce(
        DataFrame.unionByName,
        _subtrie_pairs(members_df, prefix_bits, max_distance, pair_size),
    )
    find_edges = partial(_link_subtries, max_distance=max_distance)
    return map_groups(
        pairs_df, _PAIR_KEYS, ["path"], find_edges, "node long, root long"
    )


def _shared_bits(num_blocks: int, max_distance: int) -> int:
    return 64 // num_blocks * (num_blocks - max_distance)


def _block_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose the block count. More blocks give more tries with smaller subtries, but the same result."""
    num_blocks = max_distance + 1
    while (
        num_fingerprints >> _shared_bits(num_blocks, max_distance)
        > _TARGET_SUBTRIE_SIZE
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TRIE_COUNT
    ):
        num_blocks += 1
    return num_blocks


def _permute_fingerprint(
    fingerprint: Column, num_blocks: int, max_distance: int
) -> Iterator[Column]:
    """Yield one permuted fingerprint per trie, with the blocks that may differ moved to the low bits."""
    spans = list(pairwise(64 * block // num_blocks for block in range(num_blocks + 1)))
    for differing_spans in combinations(spans, max_distance):
        path, bit_offset = lit(0).cast("long"), 0
        for low, high in [
            *differing_spans,
            *(span for span in spans if span not in differing_spans),
        ]:
            bits = shiftrightunsigned(
                shiftleft(fingerprint, 64 - high), 64 - high + low
            )
            path = path.bitwiseOR(shiftleft(bits, bit_offset))
            bit_offset = bit_offset + high - low
        yield path


def _with_prefix_at_depth(members_df: DataFrame, depth: int) -> DataFrame:
    prefix = shiftrightunsigned("path", 64 - depth)
    return members_df.withColumns({"depth": lit(depth), "prefix": prefix})


def _subtrie_pairs(
    members_df: DataFrame, depth: int, max_distance: int, pair_size: int
) -> Iterator[DataFrame]:
    """Split node pairs until each fits within `pair_size`, and yield the members of those pairs."""
    self_pair_cols = {"left": col("prefix"), "right": col("prefix")}
    is_oversized = col("count") > pair_size
    members_df = _with_prefix_at_depth(members_df, depth)
    oversized_df = materialize(
        members_df.groupBy(*_NODE_KEYS).count().filter(is_oversized), "crowded-nodes"
    )
    small_df = join_skewed(
        members_df, oversized_df, _NODE_KEYS, "left_anti"
    ).withColumns(self_pair_cols)
    yield small_df.select(*_PAIR_KEYS, "path", "node")

    oversized_df = oversized_df.withColumns(self_pair_cols)
    while not oversized_df.isEmpty():
        depth, step = min(depth + _BITS_PER_DESCENT, 64), min(
            _BITS_PER_DESCENT, 64 - depth
        )
        remaining_df = join_skewed(
            members_df,
            _explode_pair_sides(oversized_df).select(*_NODE_KEYS).distinct(),
            _NODE_KEYS,
            "left_semi",
        )
        members_df = materialize(
            _with_prefix_at_depth(remaining_df, depth), "crowded-members"
        )
        pairs_df = materialize(
            _expand_child_pairs(oversized_df, members_df, step, max_distance),
            "node-pairs",
        )
        yield join_skewed(
            members_df, _explode_pair_sides(pairs_df.filter(~is_oversized)), _NODE_KEYS
        ).drop("prefix")
        oversized_df = pairs_df.filter(is_oversized)


def _explode_pair_sides(pairs_df: DataFrame) -> DataFrame:
    prefix = explode(array_distinct(array("left", "right"))).alias("prefix")
    return pairs_df.select("trie", "left", "right", prefix)


def _expand_child_pairs(
    pairs_df: DataFrame, members_df: DataFrame, step: int, max_distance: int
) -> DataFrame:
    """Return the node pairs `step` bits deeper whose prefixes are still within `max_distance`."""
    children_df = members_df.groupBy(*_NODE_KEYS).count()
    expanded_df = pairs_df.select("trie", "left", "right")
    for side in ("left", "right"):
        parent = shiftrightunsigned("prefix", step).alias(side)
        child = struct("prefix", "count").alias(f"{side}_child")
        expanded_df = expanded_df.join(
            children_df.select("trie", parent, child), ["trie", side]
        )
    left = col("left_child.prefix")
    right = col("right_child.prefix")
    count = col("left_child.count") + (left < right).cast("int") * col(
        "right_child.count"
    )
    candidates_df = expanded_df.filter(
        (left <= right) & (bit_count(left.bitwiseXOR(right)) <= max_distance)
    )
    return candidates_df.select(
        "trie", left.alias("left"), right.alias("right"), count.alias("count")
    )


def _link_subtries(batch: pa.RecordBatch, max_distance: int) -> Iterator[Sequence]:
    starts = find_group_starts(batch, _PAIR_KEYS)
    forest = _PatriciaForest(batch["path"].to_numpy().view(np.uint64), starts)
    # Two distinct subtries diverge at their trie's root. Pairs within either one are found elsewhere.
    is_self_pair = batch["left"].to_numpy() == batch["right"].to_numpy()
    search_mask = is_self_pair[forest.first] | (
        np.arange(len(forest.first)) < len(starts)
    )
    roots = np.arange(batch.num_rows)
    for left, right in forest.close_leaves(search_mask, max_distance):
        roots = union_components(roots, left, right)

    nodes = batch["node"].to_numpy()
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    has_edge = nodes != min_nodes[roots]
    yield nodes[has_edge], min_nodes[roots][has_edge]


class _PatriciaForest:
    """Path-compressed binary tries (no single-child nodes) over sorted runs of distinct paths.

    Nodes are numbered breadth-first, starting with the roots. A node's paths start at row `first` and
    differ only in their lowest `_open_bits` bits. Its children are `_child` and `_child + 1`.
    """

    def __init__(self, paths: np.ndarray, starts: np.ndarray):
        levels, node_count = [], 0
        first = starts
        end = np.append(starts[1:], len(paths))
        while len(first):
            suffix_bits = _bit_length(paths[first] ^ paths[end - 1])
            is_internal = suffix_bits > 0
            node_count = node_count + len(first)
            levels.append(
                (first, suffix_bits, node_count + 2 * (np.cumsum(is_internal) - 1))
            )
            first, end = first[is_internal], end[is_internal]
            middle = _search_first_with_bit(
                paths, first, end - 1, suffix_bits[is_internal] - 1
            )
            first = np.ravel([first, middle], "F")
            end = np.ravel([middle, end], "F")
        self.first, self._open_bits, self._child = map(np.concatenate, zip(*levels))
        self._path = paths[self.first]

    def close_leaves(
        self, search_mask: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of path pairs within `max_distance` that diverge at a node in `search_mask`."""
        children = self._child[search_mask & (self._open_bits > 0)]
        stack = [(children, children + 1)]
        while stack:
            left, right = stack.pop()
            left_bits = self._open_bits[left]
            right_bits = self._open_bits[right]
            suffix_bits = np.maximum(left_bits, right_bits)
            prefix_distance = np.bitwise_count(
                (self._path[left] ^ self._path[right]) >> suffix_bits
            )
            in_range = prefix_distance <= max_distance
            is_leaf_pair = suffix_bits == 0
            yield self.first[left[in_range & is_leaf_pair]], self.first[
                right[in_range & is_leaf_pair]
            ]

            to_expand = np.flatnonzero(in_range & ~is_leaf_pair)
            left, right = left[to_expand], right[to_expand]
            expand_left = (left_bits > right_bits)[to_expand]
            children = self._child[np.where(expand_left, left, right)]
            left, right = np.append(children, children + 1), np.where(
                expand_left, right, left
            )
            right = np.tile(right, 2)
            for start in range(0, len(left), _PAIRS_PER_STEP):
                chunk = slice(start, start + _PAIRS_PER_STEP)
                stack.append((left[chunk], right[chunk]))


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return np.bitwise_count(values)


def _search_first_with_bit(
    paths: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Find the first row from `low` to `high` with `bit` set, using a vectorised binary search."""
    while (low < high).any():
        middle = (low + high) // 2
        is_set = (paths[middle] >> bit) & 1 == 1
        low = np.where(is_set, low, middle + 1)
        high = np.where(is_set, middle, high)
    return low
