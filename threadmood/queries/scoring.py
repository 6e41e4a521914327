"""Queries that apply the saved model to comments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from threadmood.functions.polarity import unpivot_polarities
from threadmood.learning.model import load_model
from threadmood.operators import audit
from threadmood.operators.scoring import (
    SCORED_SCHEMA,
    flag_comments,
    estimate_monthly_rates,
)
from threadmood.operators.terms import explain_flags
from threadmood.plans.sentiment_job import JobSettings, run_with_saved_model
from threadmood.sources.files import read_parquet
from threadmood.sources.forum import Forum
from threadmood.sources.scratch import new_scratch_path
from threadmood.sources.sizes import portions


def comment_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return probabilities and flags for all comments, scorable or not; null for a null body."""
    forum = Forum(spark, sf_dir)
    flagged_df = load_model(forum).flag(forum.comments)
    return flagged_df.select("id", "known_terms", "p_pos", "p_neg", "pos", "neg")


def score_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored scored table used by all reports, with n-grams joined by spaces."""
    forum = Forum(spark, sf_dir)
    input_paths = forum.path("comments"), forum.path("submissions")
    output_path = new_scratch_path(spark, "job")
    job_run = run_with_saved_model(
        spark, *input_paths, sf_dir, output_path, JobSettings(reports=())
    )
    scored_df = read_parquet(spark, job_run.paths["scored"], SCORED_SCHEMA)
    return scored_df.withColumn("ngrams", array_join("ngrams", " "))


def flagged_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per scored comment and flagged polarity, with its predicted probability."""
    forum = Forum(spark, sf_dir)
    scored_df = flag_comments(forum.comments, forum.submissions, load_model(forum))
    polarity_cols = unpivot_polarities(
        flag=("pos", "neg"), probability=("p_pos", "p_neg")
    )
    return (
        scored_df.select("comment_id", "submission_id", polarity_cols)
        .filter("flag = 1")
        .drop("flag")
    )


def flag_explanations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three contributing terms for each flag on a comment's latest version."""
    forum = Forum(spark, sf_dir)
    comments_df = forum.table("comments").filter(col("id").isNotNull())
    # Co-locate each comment's versions in small partitions to rank terms without another shuffle.
    partitioned_df = comments_df.select("id", "retrieved_on", "body").repartition(
        portions(comments_df), "id"
    )
    max_retrieved_on = F.max("retrieved_on").over(Window.partitionBy("id"))
    latest_df = partitioned_df.withColumn("last", max_retrieved_on).filter(
        col("retrieved_on") == col("last")
    )
    explanations_df = explain_flags(
        load_model(forum).flag(latest_df), forum.table("model_terms")
    )
    return explanations_df.drop("retrieved_on")


def scoring_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and sentiment rates for scored comments and for each exclusion reason."""
    forum = Forum(spark, sf_dir)
    return audit.build_scoring_funnel(
        forum.comments, forum.submissions, load_model(forum)
    )


def sampled_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly and overall sentiment rates by scoring a 2% sample of the comments."""
    forum = Forum(spark, sf_dir)
    return estimate_monthly_rates(
        forum.table("comments"), forum.submissions, load_model(forum)
    )
