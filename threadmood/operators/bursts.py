"""Sessionize each submission's comments into bursts separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from threadmood.operators.tallies import flag_count_aggs, sum_count_aggs

MAX_GAP_SECONDS = 1_800


def tally_partial_bursts(
    scored_df: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Aggregate counts, `first_utc` and `last_utc` per submission and `max_gap`-second bucket.

    Comments in the same time bucket always belong to the same burst, so even the busiest submission
    is reduced to one row per bucket before any sorting.
    """
    return (
        scored_df.filter(col("created_utc").isNotNull())
        .groupBy("submission_id", floor(col("created_utc") / max_gap).alias("stretch"))
        .agg(
            F.min("created_utc").alias("first_utc"),
            F.max("created_utc").alias("last_utc"),
            *flag_count_aggs(),
        )
        .drop("stretch")
    )


def merge_bursts(bursts_df: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Merge a submission's partial or existing bursts that are at most `max_gap` seconds apart."""
    window = Window.partitionBy("submission_id").orderBy("first_utc")
    previous_end = F.max("last_utc").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts_df.withColumn("after_pause", col("first_utc") - previous_end > max_gap)
        .withColumn("burst", count_if("after_pause").over(window))
        .groupBy("submission_id", "burst")
        .agg(
            F.min("first_utc").alias("first_utc"),
            F.max("last_utc").alias("last_utc"),
            *sum_count_aggs(),
        )
        .drop("burst")
    )
