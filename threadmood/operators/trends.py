"""Sentiment trends from tallies per `date`. Null and known invalid dates are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from threadmood.functions.polarity import unpivot_polarities
from threadmood.operators.charts import exclude_dates
from threadmood.operators.comments import get_latest_records, prepare_submissions
from threadmood.operators.ranking import add_row_numbers
from threadmood.operators.skew import join_skewed
from threadmood.operators.tallies import merge_tallies, counts_to_rates
from threadmood.sources.scratch import materialize


def _filter_valid_dates(daily: DataFrame) -> DataFrame:
    return exclude_dates(daily).filter(col("date").isNotNull())


def _explode_over_window(daily: DataFrame, days: int) -> DataFrame:
    """Replicate each row over its `date` and the next `days` days, with the offset in `age`."""
    exploded = daily.withColumn("age", explode(sequence(lit(0), lit(days))))
    return exploded.withColumn("date", date_add("date", "age"))


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def compute_rolling_rates(daily: DataFrame, days: int = 7) -> DataFrame:
    """Compute pooled rates over a trailing window of `days` for every calendar day in the range."""
    daily = materialize(_filter_valid_dates(daily), "daily")
    epoch_day = unix_date("date")
    date_range = daily.agg(
        F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
    )
    calendar = date_range.select(
        explode(sequence("first", "last")).alias("day")
    ).select(date_from_unix_date("day").alias("date"))
    window_counts = (
        calendar.join(_explode_over_window(daily, days - 1), "date", "left")
        .groupBy("date")
        .agg(
            _sum_where(col("age") == 0, "n_comments").alias("n_comments"),
            _sum_where(col("age") >= 0, "n_comments").alias("n_week"),
            F.sum("n_pos").alias("n_pos"),
            F.sum("n_neg").alias("n_neg"),
        )
    )
    return counts_to_rates(window_counts, out_of="n_week")


def detect_rate_shifts(
    daily: DataFrame, baseline_days: int = 28, z_threshold: float = 3.0
) -> DataFrame:
    """Run a two-proportion z-test of each day's rate against the preceding days, per polarity."""
    unpivoted = daily.select(
        "date", "n_comments", unpivot_polarities(flagged=("n_pos", "n_neg"))
    )
    is_current_day = col("age") == 0
    is_baseline = col("age") > 0
    counts = (
        _explode_over_window(_filter_valid_dates(unpivoted), baseline_days)
        .groupBy("date", "polarity")
        .agg(
            _sum_where(is_current_day, "n_comments").alias("n_comments"),
            _sum_where(is_current_day, "flagged").alias("flagged"),
            _sum_where(is_baseline, "n_comments").alias("n_before"),
            _sum_where(is_baseline, "flagged").alias("flagged_before"),
        )
        .filter(col("n_comments") > 0)
    )
    n = col("n_comments")
    n_before = col("n_before")
    rate = col("flagged") / n
    rate_before = try_divide("flagged_before", n_before)
    pooled_rate = (col("flagged") + col("flagged_before")) / (n + n_before)
    variance = pooled_rate * (1 - pooled_rate) * (1 / n + try_divide(lit(1), n_before))
    z = try_divide(rate - rate_before, sqrt(variance))
    return counts.select(
        "date",
        "polarity",
        n,
        rate.alias("rate"),
        n_before,
        rate_before.alias("rate_before"),
        z.alias("z"),
        coalesce(F.abs(F.round(z, 6)) > z_threshold, lit(False)).alias("is_shift"),
    )


def attribute_rate_shifts(
    submission_tallies: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Compute each submission's contribution to each shift found by `detect_rate_shifts`.

    Takes tallies per submission and `date`. `contribution` is the submission's flagged count minus
    the count expected at the baseline rate, divided by the day's comment count, so a shift's
    contributions sum to its `day_change`. `place` ranks them in the direction of the shift, with
    ties broken by ascending `submission_id`.
    """
    submission_tallies = materialize(submission_tallies, "story-days")
    shifts = detect_rate_shifts(merge_tallies(submission_tallies, "date")).filter(
        "is_shift"
    )
    shifts = materialize(shifts.withColumnRenamed("n_comments", "n_day"), "shifts")
    unpivoted = submission_tallies.select(
        "*", unpivot_polarities(n_flagged=("n_pos", "n_neg"))
    )
    excess_flagged = col("n_flagged") - col("n_comments") * col("rate_before")
    contributions = join_skewed(unpivoted, shifts, ["date", "polarity"]).withColumns(
        {
            "day_change": col("rate") - col("rate_before"),
            "contribution": excess_flagged / col("n_day"),
        }
    )
    sort_key = when(col("day_change") > 0, -1).otherwise(1) * F.round(
        "contribution", 12
    )
    ranked = add_row_numbers(
        contributions.withColumn("against", sort_key),
        ["date", "polarity"],
        ["against", "submission_id"],
    )
    with_titles = ranked.join(
        prepare_submissions(get_latest_records(submissions)), "submission_id"
    )
    columns = [
        "submission_id",
        "title",
        "n_comments",
        "n_flagged",
        "day_change",
        "contribution",
    ]
    return with_titles.select("date", "polarity", *columns, col("place").cast("int"))
