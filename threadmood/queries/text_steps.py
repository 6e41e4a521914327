"""Queries that return comment text after each preprocessing step, to trace a term's origin."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join

from threadmood.functions import text
from threadmood.functions.lines import get_json_string_field
from threadmood.functions.ngrams import ngrams, sanitize, term_bag
from threadmood.sources.forum import Forum
from threadmood.sources.sizes import repartition_if_small


def _select_comment_text(spark: SparkSession, sf_dir: str, value: Column) -> DataFrame:
    return Forum(spark, sf_dir).comments.select("id", value.alias("text"))


def _normalize_up_to_step(
    spark: SparkSession, sf_dir: str, last: Callable
) -> DataFrame:
    steps = text.CLEANING_STEPS[: text.CLEANING_STEPS.index(last) + 1]
    return _select_comment_text(spark, sf_dir, text.normalize("body", steps))


def _select_joined_terms(spark: SparkSession, sf_dir: str, terms: Column) -> DataFrame:
    return _select_comment_text(spark, sf_dir, array_join(terms, " "))


def text_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comment bodies with whitespace collapsed."""
    return _normalize_up_to_step(spark, sf_dir, text.collapse_whitespace)


def text_strip_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comment bodies after the step that removes URLs."""
    return _normalize_up_to_step(spark, sf_dir, text.strip_links)


def text_strip_specials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comment bodies after the step that removes special characters."""
    return _normalize_up_to_step(spark, sf_dir, text.strip_symbols)


def text_trim_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comment bodies after the step that trims hyphens and apostrophes around words."""
    return _normalize_up_to_step(spark, sf_dir, text.trim_word_edges)


def text_contractions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comment bodies after the step that removes apostrophes outside listed contractions."""
    return _normalize_up_to_step(spark, sf_dir, text.drop_apostrophes)


def text_elisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comment bodies after the step that marks elisions, before lowercasing."""
    return _normalize_up_to_step(spark, sf_dir, text.mark_elisions)


def text_lowercase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return fully cleaned, lowercased comment bodies, before tokenization."""
    return _select_comment_text(spark, sf_dir, text.normalize("body"))


def text_tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split comment bodies into word and punctuation tokens after collapsing whitespace only."""
    return _select_joined_terms(
        spark, sf_dir, text.split_tokens(text.collapse_whitespace("body"))
    )


def text_unigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unigrams of each comment body."""
    return _select_joined_terms(spark, sf_dir, ngrams(text.tokenize("body"), 1))


def text_bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bigrams of each comment body."""
    return _select_joined_terms(spark, sf_dir, ngrams(text.tokenize("body"), 2))


def text_trigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trigrams of each comment body."""
    return _select_joined_terms(spark, sf_dir, ngrams(text.tokenize("body"), 3))


def text_ngram_bag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each body's bag of n-grams as passed to the classifiers, including empty terms."""
    return _select_joined_terms(spark, sf_dir, term_bag("body"))


def text_sanitize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each body's parsed text, unigrams, bigrams and trigrams as separate columns."""
    return _select_comment_text(spark, sf_dir, sanitize("body")).select("id", "text.*")


def text_ascii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comment bodies with non-ASCII characters removed, as in the corpus job."""
    return _select_comment_text(spark, sf_dir, text.drop_non_ascii("body"))


def line_bodies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each raw comment line's body; null unless it is a string field of a JSON object."""
    lines_df = repartition_if_small(Forum(spark, sf_dir).table("comment_lines"))
    return lines_df.select(
        "line_no", get_json_string_field("line", "body").alias("body")
    )
