"""Queries that clean comment text and compute n-gram statistics."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.functions.text import parse_text
from threadmood.operators import corpus
from threadmood.plans.corpus_job import run_corpus_job
from threadmood.sources.forum import Forum
from threadmood.sources.scratch import new_scratch_path


def parse_comment_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse comments into lowercase word and punctuation tokens, removing URLs and symbols."""
    return Forum(spark, sf_dir).comments.select(
        "id", parse_text("body").alias("parsed")
    )


def comment_ngrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each comment's unigrams, bigrams and trigrams, with total and distinct term counts."""
    return corpus.describe_ngrams(Forum(spark, sf_dir).comments)


def apostrophe_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words containing apostrophes, to find those missing from the contraction list."""
    return corpus.count_apostrophe_forms(Forum(spark, sf_dir).comments)


def clean_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned text and n-grams of each raw comment line, or nulls if it has no body."""
    lines_df = Forum(spark, sf_dir).table("comment_lines").select("line_no", "line")
    return run_corpus_job(lines_df, new_scratch_path(spark, "corpus"))


def vocabulary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved vocabulary's coverage of each month's terms, to decide when to retrain."""
    forum = Forum(spark, sf_dir)
    return corpus.compute_vocabulary_coverage(
        forum.comments, forum.table("model_terms")
    )


def approx_distinct_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per month and overall, to size a vocabulary."""
    return corpus.approx_distinct_terms(Forum(spark, sf_dir).comments)


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent terms with approximate, bounded-error counts."""
    return corpus.approx_frequent_terms(Forum(spark, sf_dir).comments)
