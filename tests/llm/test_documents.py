"""Tests for deduplicating documents by id."""

import pytest

from tests.compare import assert_same_rows
from threadmood.llm.documents import deduplicate_by_id
from threadmood.sources.files import create_small_dataframe


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_keeps_min_text_per_id_with_and_without_broadcast(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    expected = [("x", 1, "alone"), ("x", 2, "a"), ("x", 3, None), ("x", 4, "tie")]
    dropped = [
        ("x", 2, "b"),
        ("x", 2, None),
        ("x", 3, None),
        ("y", 4, "tie"),
        ("x", None, "no id"),
    ]
    docs = create_small_dataframe(
        spark, dropped + expected, "count string, doc_id long, text string"
    )
    assert_same_rows(deduplicate_by_id(docs).collect(), expected)
