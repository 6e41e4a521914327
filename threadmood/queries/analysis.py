"""Sentiment analysis queries by time, state, vote score, submission, term and reply thread."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.learning.model import load_model
from threadmood.learning.topics import topic_rates
from threadmood.operators import edits, states, stories, terms, threads, trends, votes
from threadmood.operators.scoring import flag_latest_comments, score_comments
from threadmood.plans.report_job import tally_forum
from threadmood.sources.forum import Forum
from threadmood.sources.scratch import materialize


def rolling_weekly_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute seven-day rolling sentiment rates, filling in missing dates."""
    return trends.compute_rolling_rates(tally_forum(Forum(spark, sf_dir), "date"))


def sentiment_shift_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect sentiment shifts by testing each day's rates against the preceding four weeks."""
    return trends.detect_rate_shifts(tally_forum(Forum(spark, sf_dir), "date"))


def shift_day_stories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each submission's contribution to each detected daily sentiment shift."""
    forum = Forum(spark, sf_dir)
    return trends.attribute_rate_shifts(
        tally_forum(forum, "date", "submission_id"), forum.submissions
    )


def state_month_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rates by state and month with subtotals and standard errors, for maps over time."""
    return states.compute_state_month_totals(
        tally_forum(Forum(spark, sf_dir), "state", "month")
    )


def state_rates_by_author(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute state rates with authors weighted equally, so frequent posters do not skew them."""
    return states.compute_author_weighted_rates(
        tally_forum(Forum(spark, sf_dir), "state", "author")
    )


def score_sentiment_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate comment and submission scores with each sentiment flag."""
    return votes.compute_score_correlations(
        tally_forum(Forum(spark, sf_dir), *votes.SCORE_COLUMNS)
    )


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute vote score percentiles for positive, negative, mixed and neutral comments."""
    return votes.compute_score_percentiles(
        tally_forum(Forum(spark, sf_dir), "pos", "neg", "comment_score")
    )


def top_stories_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each month's top ten submissions per polarity, among those with enough comments."""
    forum = Forum(spark, sf_dir)
    return stories.top_stories_by_month(
        forum.comments, forum.submissions, load_model(forum)
    )


def title_versus_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute comment sentiment rates grouped by the sentiment of the submission title."""
    forum = Forum(spark, sf_dir)
    return stories.rates_by_title_flags(
        forum.comments, forum.submissions, load_model(forum)
    )


def surest_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten titles per polarity by Wilson lower bound, to penalise small samples."""
    return stories.top_titles_by_wilson_bound(
        tally_forum(Forum(spark, sf_dir), "title")
    )


def rate_by_thread_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute comment sentiment rates by time elapsed since the submission was posted."""
    forum = Forum(spark, sf_dir)
    return stories.rates_by_thread_age(
        forum.comments, forum.submissions, load_model(forum)
    )


def edit_mood_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sentiment changes from edits and deletions, which a late fetch would miss."""
    forum = Forum(spark, sf_dir)
    return edits.count_edit_mood_changes(forum.table("comments"), load_model(forum))


def _load_scored_comments(
    spark: SparkSession, sf_dir: str, by_time: bool = False
) -> DataFrame:
    forum = Forum(spark, sf_dir)
    inputs = forum.comments, forum.submissions, load_model(forum)
    return score_comments(*inputs, by_time=by_time, in_batches=False)


def term_sentiment_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sentiment rates of the comments containing each frequent word or phrase."""
    return terms.compute_term_rates(_load_scored_comments(spark, sf_dir, by_time=True))


def trending_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each week's fastest-growing words and phrases with their sentiment rates."""
    return terms.trending_terms(_load_scored_comments(spark, sf_dir, by_time=True))


def topic_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return discussion topics with their top terms and sentiment rates."""
    return topic_rates(_load_scored_comments(spark, sf_dir))


def _load_flagged_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    forum = Forum(spark, sf_dir)
    return materialize(
        flag_latest_comments(forum.comments, load_model(forum), "parent_id"), "replies"
    )


def reply_sentiment_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count parent-reply pairs by parent sentiment and reply sentiment."""
    return threads.count_reply_mood_pairs(_load_flagged_replies(spark, sf_dir))


def rate_by_reply_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sentiment rates by reply depth."""
    return threads.rates_by_depth(_load_flagged_replies(spark, sf_dir))


def branch_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the size and sentiment rates of the reply tree under each top-level comment."""
    return threads.compute_branch_rates(_load_flagged_replies(spark, sf_dir))
