"""Prepare the data for the state maps, the time series chart and the scatter plots."""

import datetime
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from threadmood.functions import ColumnOrName, as_column

# Dates known to come from incorrect comment timestamps.
EXCLUDED_DATES = (datetime.date(2018, 12, 31),)

# Regions that are not shown on the maps.
UNMAPPED_STATES = ("District of Columbia", "Puerto Rico")

# Colour scale for each map, as (source column, lower bound, upper bound).
MAP_SCALES = {
    "pos_intensity": ("positive", 0.0, 0.1),
    "neg_intensity": ("negative", 0.9, 1.0),
    "gap_intensity": ("gap", 0.8, 0.95),
}
FULL_RANGE_SCALES = {
    "pos_intensity": ("positive", 0.0, 1.0),
    "neg_intensity": ("negative", 0.0, 1.0),
    "gap_intensity": ("gap", -1.0, 1.0),
}


def exclude_dates(
    df: DataFrame, dates: Sequence[datetime.date] = EXCLUDED_DATES
) -> DataFrame:
    """Filter out rows whose `date` is in `dates`. Rows with a null date are kept."""
    return df.filter(col("date").isNull() | ~col("date").isin(list(dates)))


def exclude_states(df: DataFrame, states: Sequence[str] = UNMAPPED_STATES) -> DataFrame:
    """Filter out rows whose `state` is in `states`."""
    return df.filter(~col("state").isin(list(states)))


def scale_intensity(value: ColumnOrName, low: float, high: float) -> Column:
    """Map a value to a colour intensity: 1 at `low`, 0 at `high`, null below and negative above."""
    # Round so that floating-point error cannot push a boundary value outside the scale.
    normalized = F.round((as_column(value) - low) / (high - low), 12)
    return when(normalized >= 0, 1 - sqrt(normalized))


def compute_state_map_metrics(
    state_report_df: DataFrame,
    scales: Mapping[str, tuple[str, float, float]] = MAP_SCALES,
) -> DataFrame:
    """Return each mapped state's rates, their `gap` and an intensity for each of the `scales`."""
    mapped_df = exclude_states(state_report_df).withColumn(
        "gap", col("negative") - col("positive")
    )
    return mapped_df.withColumns(
        {name: scale_intensity(*scale) for name, scale in scales.items()}
    )


def unpivot_rates(report_df: DataFrame, x_col: str) -> DataFrame:
    """Unpivot each row into Positive and Negative `series` points, with `x_col` as a string `x`."""
    wide_df = report_df.select(
        lit(x_col).alias("chart"),
        col(x_col).cast("string").alias("x"),
        col("positive").alias("Positive"),
        col("negative").alias("Negative"),
    )
    return wide_df.unpivot(["chart", "x"], ["Positive", "Negative"], "series", "rate")


def build_chart_points(
    by_day_df: DataFrame,
    by_submission_score_df: DataFrame,
    by_comment_score_df: DataFrame,
) -> DataFrame:
    """Union the unpivoted rates of the time series (minus `EXCLUDED_DATES`) and scatter plots."""
    chart_dfs = [
        unpivot_rates(exclude_dates(by_day_df), "date"),
        unpivot_rates(by_submission_score_df, "submission_score"),
        unpivot_rates(by_comment_score_df, "comment_score"),
    ]
    return reduce(DataFrame.unionByName, chart_dfs)
