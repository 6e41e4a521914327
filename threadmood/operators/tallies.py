"""Tallies: total, positive and negative counts of scored comments per group.

Tallies are additive, so comments are aggregated as early as possible, and joins, subtotals and
persisted state all operate on tallies instead of individual comments. Rates are derived last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from threadmood.functions import ColumnOrName
from threadmood.functions.dates import utc_date, utc_month, utc_week

COUNT_COLUMNS = ("n_comments", "n_pos", "n_neg")
COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
PERIODS = {"date": utc_date, "week": utc_week, "month": utc_month}
ALL = "all"

Grouping = tuple[str, ...]


def dimension(key: ColumnOrName) -> ColumnOrName:
    """Resolve a grouping key. Names in `PERIODS` map to that UTC period of `created_utc`."""
    if isinstance(key, str) and key in PERIODS:
        return PERIODS[key]("created_utc").alias(key)
    return key


def flag_count_aggs() -> list[Column]:
    """Return aggregations that compute `COUNT_COLUMNS` from the `pos` and `neg` flags."""
    return [
        count("*").alias("n_comments"),
        count_if(col("pos") == 1).alias("n_pos"),
        count_if(col("neg") == 1).alias("n_neg"),
    ]


def sum_count_aggs() -> list[Column]:
    """Return aggregations that sum the `COUNT_COLUMNS` of existing tallies."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS]


def tally(scored: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute `COUNT_COLUMNS` per `dimension`, or a single total row if none is given."""
    return scored.groupBy(*map(dimension, group_cols)).agg(*flag_count_aggs())


def merge_tallies(tallies: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Roll tallies up to coarser groups."""
    return tallies.groupBy(*group_cols).agg(*sum_count_aggs())


def tally_groupings(
    scored: DataFrame, groupings: Sequence[Grouping], *common_keys: str
) -> DataFrame:
    """Tally several grouping sets in one pass. The `grouping` column identifies each row's set.

    Every set includes `common_keys`. Keys that are not yet in the DataFrame are skipped, so a join
    can add them before `merge_grouping_tallies`.
    """
    periods = {key for keys in groupings for key in keys} & PERIODS.keys()
    with_periods = scored.withColumns(
        {name: PERIODS[name]("created_utc") for name in sorted(periods)}
    )
    exploded = with_periods.withColumn(
        "grouping", explode(lit(sorted({*map(",".join, groupings)})))
    )
    return exploded.groupBy(*_grouping_keys(exploded, groupings, common_keys)).agg(
        *flag_count_aggs()
    )


def merge_grouping_tallies(
    tallies: DataFrame, groupings: Sequence[Grouping]
) -> DataFrame:
    """Roll a `tally_groupings` result up to one row per group in each grouping set."""
    return merge_tallies(tallies, *_grouping_keys(tallies, groupings))


def select_grouping(tallies: DataFrame, keys: Grouping) -> DataFrame:
    """Extract the tallies of one grouping set from a `tally_groupings` result."""
    return merge_tallies(tallies.filter(col("grouping") == ",".join(keys)), *keys)


def _grouping_keys(
    df: DataFrame, groupings: Sequence[Grouping], common_keys: Sequence[str] = ()
) -> list[ColumnOrName]:
    """Return the group-by columns, with each key set to null in grouping sets that exclude it."""
    columns = ["grouping", *common_keys]
    for key in sorted(
        {key for keys in groupings for key in keys} & {*df.columns} - {*common_keys}
    ):
        groupings_with_key = [",".join(keys) for keys in groupings if key in keys]
        columns.append(
            when(col("grouping").isin(groupings_with_key), col(key)).alias(key)
        )
    return columns


def expand_for_subtotals(df: DataFrame, *keys: str) -> DataFrame:
    """Replicate rows with `ALL` in every combination of the string `keys`, for cube aggregation."""
    for key in keys:
        df = df.withColumn(key, explode(array(key, lit(ALL))))
    return df


def counts_to_rates(tallies: DataFrame, out_of: str = "n_comments") -> DataFrame:
    """Replace `n_pos` and `n_neg` with `positive` and `negative` rates, null if `out_of` is 0."""
    rates = {
        "positive": try_divide("n_pos", out_of),
        "negative": try_divide("n_neg", out_of),
    }
    return tallies.withColumns(rates).drop("n_pos", "n_neg")


def flag_rate_aggs() -> list[Column]:
    """Return aggregations for the `positive` and `negative` rates, ignoring null flags."""
    return [avg("pos").alias("positive"), avg("neg").alias("negative")]
