"""Apply a sentiment model to scorable comments.

`score_comments`, `flag_comments` and `tally_comments` produce the same predictions. They differ in
what goes through the join with submissions: full text, a few narrow columns, or only counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from threadmood.learning.model import SentimentModel
from threadmood.operators.comments import (
    SCORABLE_COLUMNS,
    SUBMISSION_COLUMNS,
    DEFAULT_SAMPLE_FRACTION,
    join_submissions,
    prepare_comments,
    is_scorable,
    get_latest_records,
    sample_by_id,
    get_scorable_comments,
)
from threadmood.operators.tallies import (
    ALL,
    Grouping,
    dimension,
    merge_tallies,
    merge_grouping_tallies,
    counts_to_rates,
    tally,
    tally_groupings,
    expand_for_subtotals,
)
from threadmood.sources.files import create_small_dataframe
from threadmood.sources.sizes import portions

SCORED_COLUMNS = (*SCORABLE_COLUMNS, "ngrams", "pos", "neg")
SCORED_SCHEMA = (
    "comment_id string, link_id string, created_utc bigint, body string, "
    "author_flair_text string, comment_score bigint, submission_id string, title string, "
    "submission_score bigint, ngrams array<string>, pos int, neg int"
)


def score_comments(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    with_probabilities: bool = False,
    by_time: bool = False,
    in_batches: bool = True,
) -> DataFrame:
    """Score every scorable comment and return the `SCORED_COLUMNS`.

    N-grams are several times larger than their source text, so they are generated after the join.

    `by_time` range-partitions the comments into small partitions by creation time. Terms can then
    be counted in memory, and repeat often enough for partial aggregation to cut much of the shuffle.

    `in_batches` generates and weights the terms in Arrow batches. Without it, no Python runs on the
    executors.
    """
    scorable = get_scorable_comments(comments, submissions)
    if by_time:
        scorable = scorable.repartitionByRange(
            portions(comments), "created_utc", "comment_id"
        )
    scored = model.flag_in_batches(scorable) if in_batches else model.flag(scorable)
    return scored.select(
        *SCORED_COLUMNS, *(("p_pos", "p_neg") if with_probabilities else ())
    )


def flag_comments(
    comments: DataFrame, submissions: DataFrame, model: SentimentModel
) -> DataFrame:
    """Return scored rows without text. Scoring precedes the join, so text is never shuffled."""
    return join_submissions(flag_scorable(comments, model), submissions, comments)


def tally_comments(
    comments: DataFrame, submissions: DataFrame, model: SentimentModel, *group_cols: str
) -> DataFrame:
    """Score and `tally` comments, pre-aggregating per thread to reduce the join's shuffle."""
    comment_keys = [key for key in group_cols if key not in SUBMISSION_COLUMNS]
    per_thread = tally(flag_scorable(comments, model), "submission_id", *comment_keys)
    return merge_tallies(
        join_submissions(per_thread, submissions, comments), *group_cols
    )


def tally_comment_groupings(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    groupings: Sequence[Grouping],
) -> DataFrame:
    """Score comments and compute `tally_groupings`, pre-aggregating per thread before the join."""
    per_thread = tally_groupings(
        flag_scorable(comments, model), groupings, "submission_id"
    )
    return merge_grouping_tallies(
        join_submissions(per_thread, submissions, comments), groupings
    )


def flag_scorable(comments: DataFrame, model: SentimentModel) -> DataFrame:
    """Prepare and score the comments with a scorable body, then drop the text columns."""
    return model.flag(prepare_comments(comments).filter(is_scorable())).drop(
        "body", "ngrams"
    )


def flag_latest_comments(
    comments: DataFrame, model: SentimentModel, *columns: str
) -> DataFrame:
    """Return `id`, `columns` and both flags for the latest record of each comment.

    Flags are null if the body is missing. Duplicates are rare, so scoring before deduplication is
    cheaper than shuffling the text.
    """
    flagged = model.flag(comments).select("id", *columns, "pos", "neg", "retrieved_on")
    return get_latest_records(flagged).drop("retrieved_on")


def estimate_monthly_rates(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Return exact scorable row counts and sample-based rates per month, plus an `all` total.

    Only the sampled comments are cleaned and scored.
    """
    scorable = prepare_comments(comments).filter(is_scorable())
    per_thread = scorable.groupBy("submission_id", dimension("month")).count()
    exact_counts = join_submissions(per_thread, submissions, comments).select(
        "month", "count"
    )
    sample_tallies = tally_comments(
        sample_by_id(comments, fraction, seed), submissions, model, "month"
    )
    zero_total = create_small_dataframe(
        comments.sparkSession, [(ALL, 0)], exact_counts.schema
    )
    monthly_counts = (
        expand_for_subtotals(
            exact_counts.unionByName(sample_tallies, allowMissingColumns=True), "month"
        )
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.sum("count").alias("n_comments"),
            coalesce(F.sum("n_comments"), lit(0)).alias("n_sampled"),
            F.sum("n_pos").alias("n_pos"),
            F.sum("n_neg").alias("n_neg"),
        )
    )
    return counts_to_rates(monthly_counts, out_of="n_sampled")
