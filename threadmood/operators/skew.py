"""An equi-join that handles data skew by salting hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from threadmood.sources.sizes import can_broadcast, portions

HOT_KEY_MIN_ROWS = 20_000
_SAMPLE_FRACTION = 0.01


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    left_keys: DataFrame | None = None,
    wide: bool = False,
    expansion_factor: int = 1,
) -> DataFrame:
    """Return the same rows as `left.join(right, on, how)` for an inner, left, semi or anti join.

    A side is broadcast only if it is within the session's broadcast threshold. Otherwise both sides
    are shuffled and hot keys are salted: their rows are spread across tasks, and the matching rows
    from the other side are replicated to each of those tasks.

    `left_keys` is sampled for hot keys instead of `left`. For example, if `left` is expensive to
    compute, pass its cheaper input.

    Set `wide` if the left side has large rows, such as text. It then uses a shuffle hash join over
    small partitions (see `portions`) with `right` as the build side, so `left` is never sorted and
    spilled. In that case both sides should be read directly from stored tables.

    `expansion_factor` is the ratio of the inputs' uncompressed size to their file size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot split the hot keys of a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(right, expansion_factor):
        return left.join(broadcast(right), keys, how)
    if how == "inner" and can_broadcast(left, expansion_factor):
        return left.join(right, keys, how)

    key_source = left if left_keys is None else left_keys
    num_partitions = max(portions(key_source), portions(right)) if wide else None
    left_hot_keys = hot_keys(key_source, keys)
    right_hot_keys = hot_keys(right, keys) if how == "inner" else {}
    salt_cols = []
    if left_hot_keys:
        salt_cols.append("_left_salt")
        left, right = _add_salt(
            left, right, _salt_bucket_count(keys, left_hot_keys), salt_cols[-1]
        )
    if right_hot_keys:
        salt_cols.append("_right_salt")
        right, left = _add_salt(
            right, left, _salt_bucket_count(keys, right_hot_keys), salt_cols[-1]
        )
    if wide:
        left = left.repartition(num_partitions, *keys, *salt_cols)
        right = right.repartition(num_partitions, *keys, *salt_cols).hint(
            "shuffle_hash"
        )
    elif expansion_factor > 1 and can_broadcast(right):
        # Force a sort-merge join, or the planner would broadcast `right` based on its file size.
        right = right.hint("merge")
    return left.join(right, keys + salt_cols, how).drop(*salt_cols)


def hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets to spread it across.

    The counts are estimated from a sample and affect only a join's partitioning, never its result.
    An omitted key is either infrequent or holds less than a quarter of an average partition.
    """
    if can_broadcast(df):
        return {}
    limit = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys = (
        df.select(xxhash64(*keys).alias("hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("hash")
        .agg((count("*") / _SAMPLE_FRACTION / HOT_KEY_MIN_ROWS).alias("tasks"))
        .filter(col("tasks") > 1)
        .orderBy(desc("tasks"))
        .take(limit)
    )
    return {row.hash: min(math.ceil(row.tasks), limit) for row in top_keys}


def _salt_bucket_count(keys: Sequence[str], buckets_by_hash: dict[int, int]) -> Column:
    key_hash = xxhash64(*keys)
    bucket_map = map_from_arrays(
        lit(list(buckets_by_hash)), lit(list(buckets_by_hash.values()))
    )
    return when(key_hash.isin(*buckets_by_hash), bucket_map[key_hash]).otherwise(1)


def _add_salt(
    skewed_df: DataFrame, replicated_df: DataFrame, num_buckets: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Salt by partition ID: unlike a row hash it spreads out identical rows, and unlike a random
    # number it is stable across task retries.
    return (
        skewed_df.withColumn(salt_col, spark_partition_id() % num_buckets),
        replicated_df.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1))),
    )
