"""Rank and aggregate submissions and their titles by comment sentiment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    floor,
    length,
    sqrt,
    when,
)

from threadmood.functions.polarity import unpivot_polarities
from threadmood.learning.model import SentimentModel
from threadmood.operators.comments import (
    prepare_comments,
    is_scorable,
    get_latest_records,
    prepare_submissions,
)
from threadmood.operators.ranking import top_k_per_group
from threadmood.operators.scoring import flag_latest_comments, flag_scorable
from threadmood.operators.skew import join_skewed
from threadmood.operators.tallies import (
    COUNT_COLUMNS,
    counts_to_rates,
    sum_count_aggs,
    tally,
)


def rates_by_polarity(tallies: DataFrame, min_comments: int) -> DataFrame:
    """Unpivot tallies with at least `min_comments` into one row per `polarity` with its `rate`."""
    rates = counts_to_rates(tallies.filter(col("n_comments") >= min_comments))
    unpivoted = rates.select("*", unpivot_polarities(rate=("positive", "negative")))
    return unpivoted.drop("positive", "negative")


def rate_sort_order(item_col: str) -> list[Column]:
    """Return the sort order: `rate` and `n_comments` descending, then `item_col`, nulls last."""
    return [desc("rate"), desc("n_comments"), asc_nulls_last(item_col)]


def rank_by_rate(
    tallies: DataFrame,
    item_col: str,
    within: Sequence[str] = (),
    size: int = 10,
    min_comments: int = 5,
) -> DataFrame:
    """Return the top `size` tallies per `within` and `polarity`, ranked by `rate_sort_order`."""
    polarity_rates = rates_by_polarity(tallies, min_comments)
    return top_k_per_group(
        polarity_rates, [*within, "polarity"], rate_sort_order(item_col), size
    )


def top_stories_by_month(
    comments: DataFrame, submissions: DataFrame, model: SentimentModel
) -> DataFrame:
    """Rank each month's top submissions with `rank_by_rate`, using the latest record per id."""
    with_scorable = comments.withColumn("scorable", is_scorable())
    latest = flag_latest_comments(
        with_scorable, model, "link_id", "created_utc", "scorable"
    )
    eligible = prepare_comments(latest).filter(
        col("scorable") & col("created_utc").isNotNull()
    )
    story_tallies = tally(eligible, "month", "submission_id").join(
        prepare_submissions(get_latest_records(submissions)), "submission_id"
    )
    return rank_by_rate(story_tallies, "submission_id", within=["month"]).select(
        "month", "polarity", "place", "submission_id", "title", "n_comments", "rate"
    )


def rates_by_title_flags(
    comments: DataFrame, submissions: DataFrame, model: SentimentModel
) -> DataFrame:
    """Compute comment sentiment rates for each combination of submission title flags.

    Both sides are pre-aggregated per submission, so large threads cannot skew the join.
    """
    title_flag_cols = ["title_pos", "title_neg"]
    title_counts = (
        model.flag(prepare_submissions(submissions), "title")
        .groupBy(
            "submission_id",
            col("pos").alias("title_pos"),
            col("neg").alias("title_neg"),
        )
        .agg(count("*").alias("n_fetches"))
    )
    per_thread = tally(flag_scorable(comments, model), "submission_id")
    joined = per_thread.join(title_counts, "submission_id").withColumns(
        {name: col(name) * col("n_fetches") for name in COUNT_COLUMNS}
    )
    return counts_to_rates(
        joined.groupBy(*title_flag_cols).agg(
            count("*").alias("n_submissions"), *sum_count_aggs()
        )
    )


def top_titles_by_wilson_bound(
    tallies: DataFrame, size: int = 10, z: float = 1.96
) -> DataFrame:
    """Return the top titles per `polarity` by the `lower_bound` of the Wilson score interval.

    This keeps titles with only one or two comments from dominating the ranking, without requiring
    a fixed minimum comment count.
    """
    polarity_rates = counts_to_rates(tallies).select(
        "*", unpivot_polarities(rate=("positive", "negative"))
    )
    n, rate = col("n_comments"), col("rate")
    margin = z * sqrt(n * rate * (1 - rate) + z**2 / 4)
    lower_bound = F.round((n * rate + z**2 / 2 - margin) / (n + z**2), 9)
    order_by = [desc("lower_bound"), asc_nulls_last("title")]
    top = top_k_per_group(
        polarity_rates.withColumn("lower_bound", lower_bound),
        ["polarity"],
        order_by,
        size,
    )
    return top.select("polarity", "place", "title", "n_comments", "rate", "lower_bound")


def rates_by_thread_age(
    comments: DataFrame, submissions: DataFrame, model: SentimentModel
) -> DataFrame:
    """Compute the rates of scorable comments, bucketed by hours since the submission was posted.

    `from_hour` is the bucket's lower bound: 0, 1, 2, 4, 8 and so on. It is null if a timestamp is
    missing or the comment predates its submission.
    """
    post_times = (
        get_latest_records(submissions)
        .select("id", "created_utc")
        .toDF("submission_id", "posted")
    )
    joined = join_skewed(
        flag_scorable(comments, model),
        post_times,
        "submission_id",
        left_keys=prepare_comments(comments),
    )
    age_hours = floor((col("created_utc") - col("posted")) / 3_600)
    power_of_two = F.pow(2, length(F.bin(age_hours)) - 1).cast("long")
    from_hour = when(age_hours > 0, power_of_two).when(age_hours == 0, 0)
    return counts_to_rates(tally(joined, from_hour.alias("from_hour")))
