"""Prepare comments for scoring: filter, sample, deduplicate and join to submissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, substr

from threadmood.functions import ColumnOrName, as_column
from threadmood.functions.draws import uniform
from threadmood.operators.ranking import top_k_per_group
from threadmood.operators.skew import join_skewed

DEFAULT_SAMPLE_FRACTION = 0.02

SUBMISSION_COLUMNS = ("submission_id", "title", "submission_score")
SCORABLE_COLUMNS = (
    "comment_id",
    "link_id",
    "created_utc",
    "body",
    "author_flair_text",
    "comment_score",
    *SUBMISSION_COLUMNS,
)


def strip_id_prefix(full_id: ColumnOrName) -> Column:
    """Remove the three-character type prefix, such as `t3_`. Shorter ids become empty strings."""
    return substr(full_id, lit(4))


def is_sarcastic(body: ColumnOrName = "body", marker: str = "/s") -> Column:
    """Check whether the text contains the sarcasm marker anywhere, even inside a URL."""
    return as_column(body).contains(marker)


def is_quote(body: ColumnOrName = "body", prefix: str = "&gt;") -> Column:
    """Check whether the text starts with the quote prefix."""
    return as_column(body).startswith(prefix)


def is_scorable(body: ColumnOrName = "body") -> Column:
    """Check that the text is neither sarcastic nor a quote. Returns null for null text."""
    return ~is_sarcastic(body) & ~is_quote(body)


def prepare_comments(comments_df: DataFrame) -> DataFrame:
    """Rename columns to `comment_id` and `comment_score`; turn `link_id` into `submission_id`."""
    renamed_df = comments_df.withColumnsRenamed(
        {"id": "comment_id", "score": "comment_score"}
    )
    return renamed_df.withColumn("submission_id", strip_id_prefix("link_id")).drop(
        "link_id"
    )


def prepare_submissions(submissions_df: DataFrame) -> DataFrame:
    """Select and rename the submission fields to `SUBMISSION_COLUMNS`."""
    return submissions_df.select("id", "title", "score").toDF(*SUBMISSION_COLUMNS)


def join_submissions(
    df: DataFrame, submissions_df: DataFrame, comments_df: DataFrame, wide: bool = False
) -> DataFrame:
    """Inner join `df` to every fetched version of its submission on `submission_id`.

    `comments_df` is the source of `df`, and is used to detect skewed join keys that need splitting.
    Set `wide` if the rows still include their text.
    """
    left_keys_df = prepare_comments(comments_df)
    right_df = prepare_submissions(submissions_df)
    return join_skewed(df, right_df, "submission_id", left_keys=left_keys_df, wide=wide)


def get_scorable_comments(
    comments_df: DataFrame, submissions_df: DataFrame
) -> DataFrame:
    """Join comments that pass `is_scorable` to their submissions and select `SCORABLE_COLUMNS`."""
    scorable_df = prepare_comments(comments_df).filter(is_scorable())
    joined_df = join_submissions(scorable_df, submissions_df, comments_df, wide=True)
    return joined_df.withColumn("link_id", col("submission_id")).select(
        *SCORABLE_COLUMNS
    )


def sample_by_id(
    df: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Sample a `fraction` of the ids and keep all their rows. Deterministic for a given seed."""
    return df if fraction >= 1 else df.filter(uniform("id", "sample", seed) < fraction)


def get_latest_records(df: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate by `key`, keeping the row with the latest `retrieved_on`."""
    return top_k_per_group(df, [key], [desc("retrieved_on")], 1).drop("place")


def filter_by_state_flair(df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Keep rows whose author flair exactly matches a `state_name`, and add it as `state`."""
    state_names_df = states_df.select(col("state_name").alias("state"))
    with_state_df = df.withColumn("state", col("author_flair_text"))
    return join_skewed(with_state_df, state_names_df, "state", "left_semi")
