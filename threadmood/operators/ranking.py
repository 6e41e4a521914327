"""Ranking and running totals that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from threadmood.functions import ColumnOrName
from threadmood.sources.scratch import materialize

_BLOCK_BITS = 22


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit to each input partition before the shuffle, so at most `k` rows per
    group and partition are shuffled, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `place`, the 1-based row number within each group. Group keys must not be null.

    Rows are range-partitioned, numbered within each partition, and then offset by the group's row
    count in the preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    sizes = partitioned.groupBy(*keys, "_range").count()
    offsets = sizes.select(
        *keys, "_range", (cumulative_count - col("count")).alias("place")
    )
    local_rank = row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    numbered = partitioned.join(offsets, [*keys, "_range"]).withColumn(
        "place", col("place") + local_rank
    )
    return numbered.select(*df.columns, "place")


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    totals: dict[str, str],
    bits: int = 64,
) -> DataFrame:
    """Add inclusive running totals per group. `totals` maps output columns to source columns.

    `order_col` must be a non-null integer of at most `bits` bits that is unique within a group. Its
    values are bucketed into blocks of 2**22, which are summed independently and then offset by the
    recursively computed running totals of the blocks. No window partition exceeds the block size.
    """
    grouped = df.withColumn("_group", struct(*keys) if keys else lit(0))
    return _add_blockwise_totals(grouped, order_col, totals, bits).select(
        *df.columns, *totals
    )


def _add_blockwise_totals(
    df: DataFrame, order_col: str, totals: dict[str, str], bits: int
) -> DataFrame:
    if bits <= _BLOCK_BITS:
        group_window = Window.partitionBy("_group").orderBy(order_col)
        return df.withColumns(
            {t: F.sum(value).over(group_window) for t, value in totals.items()}
        )

    block_col = f"_block_{bits}"
    df = df.withColumn(block_col, shiftright(order_col, _BLOCK_BITS))
    block_sums = df.groupBy("_group", block_col).agg(
        *(F.sum(v).alias(v) for v in totals.values())
    )
    offsets = _add_blockwise_totals(
        block_sums, block_col, totals, bits - _BLOCK_BITS
    ).select(
        "_group",
        block_col,
        *((col(t) - col(value)).alias(t) for t, value in totals.items()),
    )
    block_window = Window.partitionBy("_group", block_col).orderBy(order_col)
    return df.join(offsets, ["_group", block_col]).withColumns(
        {t: col(t) + F.sum(value).over(block_window) for t, value in totals.items()}
    )


def lower_median(df: DataFrame, column: str) -> int | None:
    """Return the exact lower median of a non-null integer column."""
    counts = add_running_totals(
        df.groupBy(column).count(), [], column, {"so_far": "count"}
    )
    return counts.filter(2 * col("so_far") >= df.count()).agg(F.min(column)).first()[0]
