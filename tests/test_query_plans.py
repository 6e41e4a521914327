"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.plans import count_shuffled_rows
from threadmood.operators import edits, terms
from threadmood.queries import analysis, quality, reports, scoring, text
from threadmood.sources.forum import Forum

SINGLE_CLEANING_PASS_QUERIES = [
    text.comment_ngrams,
    text.vocabulary_coverage,
    text.approx_distinct_terms,
    text.approx_frequent_terms,
    scoring.comment_probabilities,
    scoring.flagged_comments,
    scoring.flag_explanations,
    scoring.scoring_funnel,
    scoring.sampled_rates,
    reports.rate_by_title,
    analysis.sentiment_shift_days,
    analysis.state_month_totals,
    analysis.top_stories_by_month,
    analysis.term_sentiment_rates,
    quality.cutoff_sweep,
    quality.calibration_bins,
    quality.term_label_association,
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(monkeypatch, no_broadcast, configure):
    monkeypatch.setattr("threadmood.sources.sizes.is_small", lambda df: False)
    configure("spark.sql.maxMetadataStringLength", 1_000)


@pytest.mark.parametrize(
    "query", SINGLE_CLEANING_PASS_QUERIES, ids=lambda query: query.__name__
)
def test_text_is_cleaned_once_without_python_udfs(spark, odd_forum, query):
    plan = get_executed_plan(query(spark, odd_forum))
    assert plan.count("http[^ ]+") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_report_prunes_columns_and_aggregates_before_join(
    spark, odd_forum, large_tables
):
    plan = get_executed_plan(reports.rate_by_title(spark, odd_forum))

    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "body:string,link_id:string",
        "id:string,title:string",
    ]
    above_join, below_join = plan.split("SortMergeJoin")
    above_cleaning, below_cleaning = below_join.split("http[^ ]+")
    assert "partial_count" in above_cleaning
    assert "Exchange" not in below_cleaning.split("FileScan")[0]
    assert "body" not in above_join


def test_sampling_runs_before_text_cleaning(spark, odd_forum):
    above_cleaning, below_cleaning = get_executed_plan(
        scoring.sampled_rates(spark, odd_forum)
    ).split("http[^ ]+")
    assert "md5" in below_cleaning and "md5" not in above_cleaning


def test_edit_detection_does_not_shuffle_body_column(spark, odd_forum, large_tables):
    edited_ids_df = edits.find_edited_ids(Forum(spark, odd_forum).table("comments"))
    for df in (edited_ids_df, analysis.edit_mood_changes(spark, odd_forum)):
        above_scan = get_executed_plan(df).split("FileScan")[0]
        assert "body" not in above_scan.rpartition("Exchange")[0]
        assert "body" not in above_scan.rpartition("Exchange")[2].splitlines()[1]


@pytest.fixture
def small_portions(monkeypatch):
    monkeypatch.setattr("threadmood.sources.sizes.PORTION_BYTES", 1_000)


def count_cleaning_tasks(df: DataFrame) -> int:
    """Return the partition count of the last shuffle before text cleaning."""
    exchange = get_executed_plan(df).split("http[^ ]+")[1].split("Exchange ")[1]
    return int(re.search(r"(\d+)\), [A-Z_]+, ", exchange)[1])


def test_term_sentiment_rates_repartitions_by_input_size(
    spark, odd_forum, small_portions
):
    assert count_cleaning_tasks(analysis.term_sentiment_rates(spark, odd_forum)) > 10


def test_trending_terms_repartitions_by_input_size(
    spark, odd_forum, small_portions, monkeypatch
):
    monkeypatch.setattr(terms, "trending_terms", lambda scored_df: scored_df)
    assert count_cleaning_tasks(analysis.trending_terms(spark, odd_forum)) > 10


def test_rare_terms_are_filtered_before_weekly_comparison(spark, no_broadcast):
    ngrams_expr = "array('common', string(id)) AS ngrams"
    columns = "id % 2 * 7 * 86400 AS created_utc", ngrams_expr, "1 AS pos", "0 AS neg"
    trending_df = terms.trending_terms(spark.range(2_000).selectExpr(*columns))
    assert count_shuffled_rows(trending_df, "term") < 100
    assert trending_df.select("term", "n_comments", "n_before").collect() == [
        ("common", 1_000, 1_000)
    ]


def test_vocabulary_coverage_repartitions_by_input_size(
    spark, odd_forum, small_portions
):
    assert count_cleaning_tasks(text.vocabulary_coverage(spark, odd_forum)) > 10


def test_flag_explanations_repartitions_without_shuffling_terms(
    spark, odd_forum, small_portions
):
    explanations_df = scoring.flag_explanations(spark, odd_forum)
    assert count_cleaning_tasks(explanations_df) > 10
    assert count_shuffled_rows(explanations_df, "term") == 0


def test_flair_report_filters_null_flairs_before_scoring(
    spark, odd_forum, large_tables, monkeypatch
):
    monkeypatch.setattr("threadmood.operators.skew.hot_keys", lambda df, keys: {0: 2})
    below_cleaning = get_executed_plan(reports.rate_by_flair(spark, odd_forum)).split(
        "http[^ ]+"
    )[1]
    assert "isnotnull(author_flair_text" in below_cleaning
