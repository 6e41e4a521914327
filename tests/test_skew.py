"""Tests for joins, ranking and running totals on skewed data (one key has a third of the rows)."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count_if, desc, spark_partition_id, when

from tests.compare import assert_same_rows
from tests.forums import make_comment, make_submission, table
from tests.plans import count_shuffled_rows
from threadmood.operators.comments import get_scorable_comments
from threadmood.operators.labels import build_labelled_examples
from threadmood.operators.ranking import (
    lower_median,
    add_running_totals,
    top_k_per_group,
)
from threadmood.operators.sieve import BloomFilter
from threadmood.operators.skew import hot_keys, join_skewed
from threadmood.sources.files import create_small_dataframe

N_ROWS = 900_000


@pytest.fixture
def many(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates with key 0, a ninth are null."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 9 != 1, row_id % 1_000 + 1)
    return spark.range(N_ROWS, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def few(spark):
    rows = [
        (0, "first"),
        (0, "second"),
        (None, "null"),
        *((n, "one") for n in range(1, 900)),
    ]
    return create_small_dataframe(spark, rows, "key bigint, value string")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_row_counts(df):
    return df.groupBy(*sorted(df.columns)).count().collect()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(many, few, no_broadcast, how):
    salted_df = join_skewed(many, few, "key", how)
    assert "salt" in get_executed_plan(salted_df)
    assert_same_rows(
        collect_row_counts(salted_df), collect_row_counts(many.join(few, "key", how))
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_is_spread_across_partitions(
    many, few, no_broadcast, configure, hot_side
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    joined_df = join_skewed(
        *((many, few) if hot_side == "left" else (few, many)), "key"
    )

    per_partition_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0)
    )
    hot_key_counts = [count for _, count in per_partition_df.collect()]
    assert sum(hot_key_counts) == 2 * N_ROWS // 3
    assert max(hot_key_counts) < sum(hot_key_counts) / 3


def test_join_respects_broadcast_threshold(many, few, configure):
    assert "BroadcastHashJoin" in get_executed_plan(join_skewed(many, few, "key"))
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in get_executed_plan(join_skewed(many, few, "key"))


def test_examples_of_heavily_labelled_comment_are_spread_across_partitions(spark):
    labels = table(spark, "hand_labels", [("a", "1")] * 400)
    examples = build_labelled_examples(
        table(spark, "comments", [make_comment("a")]), labels
    )
    partition_counts = examples.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 400 / 3


def test_uniform_keys_are_not_salted(spark, no_broadcast):
    assert hot_keys(spark.range(N_ROWS), ["id"]) == {}


def test_rejects_join_types_incompatible_with_salting(many, few):
    with pytest.raises(ValueError, match="full"):
        join_skewed(many, few, "key", "full")


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1_000, numPartitions=4).withColumn("key", col("id") % 2)
    top_df = top_k_per_group(df, ["key"], [desc("id")], 2)

    assert_same_rows(
        top_df.collect(), [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)]
    )
    assert "Partial" in get_executed_plan(top_df).split("Exchange", 1)[1]


def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(1)
    boundary_values = {0, -1, 2**22 - 1, 2**22, 2**44, -(2**44), 2**63 - 1, -(2**63)}
    rows, expected = [], []
    for key in ("a", None):
        positions = boundary_values | {
            rng.randrange(-(2**bits), 2**bits) for bits in range(1, 63)
        }
        group = [(key, position, rng.randint(0, 9)) for position in sorted(positions)]
        rows += group
        expected += [
            (*row, total) for row, total in zip(group, accumulate(r[2] for r in group))
        ]

    counts_df = create_small_dataframe(
        spark, rows, "key string, position bigint, n bigint"
    )
    totals_df = add_running_totals(counts_df, ["key"], "position", {"so_far": "n"})
    assert_same_rows(totals_df.collect(), expected)


def test_lower_median_is_exact(spark):
    for values, median in [([1, 2**40, 2**50], 2**40), ([1, 1, 5, 9], 1), ([], None)]:
        assert (
            lower_median(create_small_dataframe(spark, zip(values), "x bigint"), "x")
            == median
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS key")
    is_member = "key IS NULL OR key % 10 = 0"
    bloom_filter = BloomFilter(df.filter(is_member))
    assert bloom_filter.passed(df).filter(is_member).count() == 5_000
    assert (
        50_000 - bloom_filter.stopped(df).count()
        == bloom_filter.passed(df).count()
        < 8_000
    )


def test_unlabelled_comments_are_filtered_before_label_join(spark, no_broadcast):
    comments = table(spark, "comments", [make_comment(str(n)) for n in range(1_000)])
    examples = build_labelled_examples(
        comments, table(spark, "hand_labels", [("7", "1"), (None, "1")])
    )
    assert count_shuffled_rows(examples, "body") < 50
    assert examples.select("id", "positive").collect() == [("7", 1)]


def test_comments_join_submissions_without_sorting(spark, no_broadcast):
    comments = table(
        spark, "comments", [make_comment("a"), make_comment("b", link_id="t3_s2")]
    )
    joined_df = get_scorable_comments(
        comments, table(spark, "submissions", [make_submission("s1")] * 2)
    )
    assert "Sort" not in get_executed_plan(joined_df)
    assert [row.comment_id for row in joined_df.collect()] == ["a", "a"]
