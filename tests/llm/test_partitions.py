"""Tests for attaching per-partition values to a DataFrame."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from threadmood.llm.partitions import PinnedPartitions


def test_attaches_value_to_first_row_of_each_partition_without_moving_rows(spark):
    # The second of the four partitions is empty, and the last has a single row.
    pinned = PinnedPartitions(
        spark.range(0, 12, 1, 4).filter("id < 3 OR id BETWEEN 6 AND 9")
    )
    by_partition = pinned.rows.withColumn("partition", spark_partition_id()).groupBy(
        "partition"
    )
    aggregates_df = by_partition.agg(
        count("*").alias("size"), F.sum("id").alias("reply")
    )

    result_df = pinned.with_replies(aggregates_df).select(
        spark_partition_id(), "id", "reply"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (0, 0, 3),
        (0, 1, None),
        (0, 2, None),
        (2, 6, 21),
        (2, 7, None),
        (2, 8, None),
        (3, 9, 9),
    ]
