"""Size-based broadcast and partitioning heuristics. None of them triggers a Spark job."""

import math

from pyspark.sql import DataFrame

# Counting the distinct terms in this much stored text takes a few hundred MB of memory per task.
PORTION_BYTES = 8 * 2**20
_MAX_SPLITS = 2**15
_SMALL_TABLE_BYTES_PER_CORE = 8 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is derived from its input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame, growth_factor: int = 1) -> bool:
    """Whether `growth` times the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return growth_factor * estimate_size_bytes(df) <= threshold


def is_small(df: DataFrame) -> bool:
    """Check if `df` is small enough that scanning it would leave cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return estimate_size_bytes(df) < num_cores * _SMALL_TABLE_BYTES_PER_CORE


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores, ahead of compute-heavy transformations.

    A DataFrame that is large enough to be scanned in parallel is returned as is, without a shuffle.
    """
    if is_small(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def portions(df: DataFrame) -> int:
    """Return a partition count that uses all cores, with at most about `PORTION_BYTES` per task.

    Above `_MAX_SPLITS`, e.g. when the size is unknown, fall back to `spark.sql.shuffle.partitions`.
    """
    spark = df.sparkSession
    min_partitions = estimate_size_bytes(df) // PORTION_BYTES + 1
    if min_partitions > _MAX_SPLITS:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_partitions / num_cores) * num_cores
