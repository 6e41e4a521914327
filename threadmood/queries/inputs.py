"""Input preparation and data quality queries that do not require a model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadmood.functions.polarity import POLARITIES
from threadmood.learning.training import with_split
from threadmood.operators import comments, labels
from threadmood.operators.audit import audit_inputs
from threadmood.operators.tallies import PERIODS, dimension
from threadmood.plans.stages import Run
from threadmood.sources import schemas
from threadmood.sources.files import read_parquet, write_and_read
from threadmood.sources.forum import Forum
from threadmood.sources.scratch import new_scratch_path
from threadmood.sources.states import us_states


def labelled_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join manual labels to comment bodies and add the two binary training targets."""
    forum = Forum(spark, sf_dir)
    examples_df = labels.build_labelled_examples(forum.table("comments"), forum.labels)
    return examples_df.select("id", "body", "label_text", "positive", "negative")


def scorable_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join comments to submissions, excluding bodies that are null, sarcastic or quotes."""
    forum = Forum(spark, sf_dir)
    return comments.get_scorable_comments(forum.table("comments"), forum.submissions)


def sample_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of the scorable comments for low-cost trial runs."""
    forum = Forum(spark, sf_dir)
    sample_df = comments.sample_by_id(forum.table("comments"))
    return comments.get_scorable_comments(sample_df, forum.submissions)


def split_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the train/test split and fold assignment for each labelled comment and classifier."""
    ids_df = labelled_examples(spark, sf_dir).select("id").distinct()
    split_dfs = (
        with_split(ids_df.withColumn("polarity", lit(polarity)), polarity)
        for polarity in POLARITIES
    )
    return reduce(DataFrame.union, split_dfs)


def label_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute inter-rater agreement, which matters because every rating is used in training."""
    return labels.label_agreement(Forum(spark, sf_dir).labels)


def input_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls, duplicate keys, orphaned references, invalid timestamps and invalid labels."""
    forum = Forum(spark, sf_dir)
    return audit_inputs(
        forum.table("comments"), forum.submissions, forum.labels, forum.states
    )


def stored_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the comments table with its declared schema."""
    return Forum(spark, sf_dir).table("comments")


def comments_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write comments partitioned by month to enable partition pruning, and read them back."""
    comments_df = Forum(spark, sf_dir).table("comments").select("*", dimension("month"))
    return write_and_read(
        comments_df, new_scratch_path(spark, "by-month"), partition_by=["month"]
    )


def newest_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each comment, persisted as a reusable stage."""
    forum = Forum(spark, sf_dir)
    latest_df = comments.get_latest_records(forum.table("comments"))
    with Run(spark, new_scratch_path(spark, "job")) as run:
        source = run.source("comments", forum.path("comments"))
        output = run.stage("newest_comments", latest_df.write.parquet, [source])
    return read_parquet(spark, output.path, schemas.COMMENTS)


def renamed_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename comment columns to avoid collisions with submission columns."""
    return comments.prepare_comments(Forum(spark, sf_dir).table("comments"))


def comment_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each comment's submission and parent IDs with their type prefixes stripped."""
    id_columns = (
        comments.strip_id_prefix(name).alias(name) for name in ("link_id", "parent_id")
    )
    return Forum(spark, sf_dir).table("comments").select("id", *id_columns)


def comment_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the UTC day, week and month in which each comment was created."""
    return Forum(spark, sf_dir).table("comments").select("id", *map(dimension, PERIODS))


def comments_without_sarcasm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comments whose body is non-null and has no sarcasm marker."""
    return Forum(spark, sf_dir).table("comments").filter(~comments.is_sarcastic())


def comments_without_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comments whose body is non-null and does not start with a quote."""
    return Forum(spark, sf_dir).table("comments").filter(~comments.is_quote())


def comments_with_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner-join comments to their submission's title and score, without filtering on body."""
    forum = Forum(spark, sf_dir)
    comments_df = forum.table("comments")
    joined_df = comments.join_submissions(
        comments.prepare_comments(comments_df), forum.submissions, comments_df
    )
    return joined_df.select("comment_id", "comment_score", *comments.SUBMISSION_COLUMNS)


def comments_from_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comments whose author flair exactly matches a state name."""
    forum = Forum(spark, sf_dir)
    return comments.filter_by_state_flair(forum.table("comments"), forum.states).select(
        "id", "author", "state"
    )


def comments_per_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count comments for every state in the built-in list, to find gaps in map coverage."""
    flair_counts_df = (
        Forum(spark, sf_dir).table("comments").groupBy("author_flair_text").count()
    )
    state_counts_df = us_states(spark).join(
        flair_counts_df.toDF("state_name", "n_comments"), "state_name", "left"
    )
    return state_counts_df.fillna(0, ["n_comments"])


def label_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every rating with the two training targets derived from its label."""
    return labels.with_targets(Forum(spark, sf_dir).labels)
