"""Tests for resolving reply chains to their root comment and depth."""

import pytest

from tests.compare import assert_same_rows
from threadmood.operators import threads
from threadmood.sources.files import create_small_dataframe

SCHEMA = "id string, parent_id string, pos int, neg int"


def chain(length):
    return [(f"c{n}", f"t1_c{n - 1}" if n else "t3_s", 1, 0) for n in range(length)]


UNROOTED_COMMENTS = [
    ("self", "t1_self", 0, 1),
    ("ping", "t1_pong", 0, 1),
    ("pong", "t1_ping", 0, 1),
    ("below cycle", "t1_ping", 0, 1),
    ("orphan", "t1_missing", 0, 1),
    ("below orphan", "t1_orphan", 0, 1),
    ("no parent", None, 0, 1),
    ("other prefix", "t2_c0", None, None),
]


@pytest.mark.parametrize("length", [0, 1, 2, 4, 5, 300])
def test_reply_chains_of_any_depth_resolve_to_root(spark, length):
    positions_df = threads.resolve_thread_positions(
        create_small_dataframe(spark, chain(length) + UNROOTED_COMMENTS, SCHEMA)
    )
    assert_same_rows(
        positions_df.collect(), [(f"c{n}", "c0", n, 1, 0) for n in range(length)]
    )


def test_unrooted_comments_have_null_depth_and_no_branch(spark):
    rows = (
        chain(3)
        + UNROOTED_COMMENTS
        + [("silent", "t1_c0", None, None), ("alone", "t3_s", 0, 0)]
    )
    comments_df = create_small_dataframe(spark, rows, SCHEMA)

    assert_same_rows(
        threads.rates_by_depth(comments_df).collect(),
        [
            (0, 2, 0.5, 0.0),
            (1, 2, 1.0, 0.0),
            (2, 1, 1.0, 0.0),
            (None, len(UNROOTED_COMMENTS), 0.0, 1.0),
        ],
    )
    assert_same_rows(
        threads.compute_branch_rates(comments_df).collect(),
        [("c0", 1, 0, 3, 2, 1.0, 0.0)],
    )
