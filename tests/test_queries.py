"""Check query results against their reference SQL, mainly on a forum dataset of edge cases."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.forums import write_forum_tables
from threadmood.queries import (
    analysis,
    analysis_sql,
    deliveries,
    deliveries_sql,
    inputs,
    inputs_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    text_steps,
    text_steps_sql,
    training,
    training_sql,
)

REFERENCE_SQL = {
    text.clean_corpus: text_sql.CLEAN_CORPUS,
    text.parse_comment_text: text_sql.PARSED_TEXT,
    text.apostrophe_forms: text_sql.APOSTROPHE_FORMS,
    text.comment_ngrams: text_sql.COMMENT_NGRAMS,
    text.vocabulary_coverage: text_sql.VOCABULARY_COVERAGE,
    text_steps.text_whitespace: text_steps_sql.COLLAPSED_WHITESPACE,
    text_steps.text_strip_urls: text_steps_sql.WITHOUT_LINKS,
    text_steps.text_strip_specials: text_steps_sql.WITHOUT_SYMBOLS,
    text_steps.text_trim_edges: text_steps_sql.TRIMMED_WORD_EDGES,
    text_steps.text_contractions: text_steps_sql.ONLY_LISTED_CONTRACTIONS,
    text_steps.text_elisions: text_steps_sql.MARKED_ELISIONS,
    text_steps.text_tokenize: text_steps_sql.RAW_TOKENS,
    text_steps.text_lowercase: text_steps_sql.LOWER_CASE,
    text_steps.text_unigrams: text_steps_sql.UNIGRAMS,
    text_steps.text_bigrams: text_steps_sql.BIGRAMS,
    text_steps.text_trigrams: text_steps_sql.TRIGRAMS,
    text_steps.text_sanitize: text_steps_sql.SANITIZED,
    text_steps.text_ngram_bag: text_steps_sql.TERM_BAGS,
    text_steps.line_bodies: text_sql.LINE_BODIES,
    text_steps.text_ascii: text_steps_sql.ASCII_ONLY,
    inputs.labelled_examples: inputs_sql.LABELLED_EXAMPLES,
    inputs.scorable_comments: inputs_sql.SCORABLE_COMMENTS,
    inputs.sample_comments: inputs_sql.SAMPLED_COMMENTS,
    inputs.split_examples: inputs_sql.EXAMPLE_SPLITS,
    inputs.label_agreement: inputs_sql.LABEL_AGREEMENT,
    inputs.input_audit: inputs_sql.INPUT_AUDIT,
    inputs.stored_comments: inputs_sql.STORED_COMMENTS,
    inputs.comments_per_state: inputs_sql.COMMENTS_PER_STATE,
    inputs.comments_by_month: inputs_sql.COMMENTS_BY_MONTH,
    inputs.newest_comments: inputs_sql.NEWEST_COMMENTS,
    inputs.renamed_comments: inputs_sql.RENAMED_COMMENTS,
    inputs.comments_without_sarcasm: inputs_sql.COMMENTS_WITHOUT_SARCASM,
    inputs.comments_without_quotes: inputs_sql.COMMENTS_WITHOUT_QUOTES,
    inputs.comments_with_submissions: inputs_sql.COMMENTS_WITH_SUBMISSIONS,
    inputs.comments_from_states: inputs_sql.COMMENTS_FROM_STATES,
    inputs.comment_links: inputs_sql.COMMENT_LINKS,
    inputs.label_targets: inputs_sql.LABEL_TARGETS,
    inputs.comment_periods: inputs_sql.COMMENT_PERIODS,
    deliveries.infer_dump_schema: deliveries_sql.DUMP_FIELDS,
    deliveries.ingest_comment_dump: deliveries_sql.COMMENT_RECORDS,
    deliveries.ingest_submission_dump: deliveries_sql.SUBMISSION_RECORDS,
    deliveries.ingest_label_csv: deliveries_sql.LABEL_RECORDS,
    deliveries.merge_comment_dump: deliveries_sql.MERGED_COMMENTS,
    deliveries.merge_submission_updates: deliveries_sql.MERGED_SUBMISSION_RATES,
    deliveries.merge_label_corrections: deliveries_sql.CORRECTED_LABELS,
    deliveries.refresh_daily_report: deliveries_sql.DAILY_REPORT_HISTORY,
    scoring.score_comments: scoring_sql.SCORED_COMMENTS,
    scoring.comment_probabilities: scoring_sql.COMMENT_PROBABILITIES,
    scoring.flag_explanations: scoring_sql.FLAG_EXPLANATIONS,
    scoring.scoring_funnel: scoring_sql.SCORING_FUNNEL,
    scoring.sampled_rates: scoring_sql.SAMPLED_RATES,
    scoring.flagged_comments: scoring_sql.FLAGGED_COMMENTS,
    reports.sentiment_job_saved_models: reports_sql.ALL_REPORTS,
    reports.rerun_with_new_cutoffs: reports_sql.ALL_REPORTS_AT_HALF_THRESHOLD,
    reports.rate_overall: reports_sql.OVERALL_RATES,
    reports.rate_by_day: reports_sql.RATES_BY_DAY,
    reports.rate_by_state: reports_sql.RATES_BY_STATE,
    reports.rate_by_submission_score: reports_sql.RATES_BY_SUBMISSION_SCORE,
    reports.rate_by_comment_score: reports_sql.RATES_BY_COMMENT_SCORE,
    reports.rate_by_title: reports_sql.RATES_BY_TITLE,
    reports.top_positive_titles: reports_sql.TOP_POSITIVE_TITLES,
    reports.top_negative_titles: reports_sql.TOP_NEGATIVE_TITLES,
    reports.state_map_metrics: reports_sql.STATE_MAP_METRICS,
    reports.rate_series: reports_sql.CHART_POINTS,
    reports.rate_by_title_from_csv: reports_sql.RATES_BY_TITLE,
    reports.rate_by_month: reports_sql.RATES_BY_MONTH,
    reports.rate_by_flair: reports_sql.RATES_BY_FLAIR,
    reports.rate_by_true_day: reports_sql.RATES_BY_VALID_DAY,
    reports.rate_by_mapped_state: reports_sql.RATES_BY_MAPPED_STATE,
    reports.full_range_map_metrics: reports_sql.FULL_RANGE_MAP_METRICS,
    analysis.rolling_weekly_rates: analysis_sql.ROLLING_WEEKLY_RATES,
    analysis.sentiment_shift_days: analysis_sql.SHIFT_DAYS,
    analysis.state_month_totals: analysis_sql.STATE_MONTH_TOTALS,
    analysis.state_rates_by_author: analysis_sql.AUTHOR_WEIGHTED_STATE_RATES,
    analysis.score_sentiment_correlation: analysis_sql.SCORE_CORRELATIONS,
    analysis.approx_score_quantiles: analysis_sql.SCORE_PERCENTILES,
    analysis.top_stories_by_month: analysis_sql.TOP_STORIES_BY_MONTH,
    analysis.title_versus_comments: analysis_sql.RATES_BY_TITLE_TONE,
    analysis.surest_titles: analysis_sql.SUREST_TITLES,
    analysis.rate_by_thread_age: analysis_sql.RATES_BY_THREAD_AGE,
    analysis.edit_mood_changes: analysis_sql.EDIT_MOOD_CHANGES,
    analysis.term_sentiment_rates: analysis_sql.TERM_RATES,
    analysis.trending_terms: analysis_sql.TRENDING_TERMS,
    analysis.reply_sentiment_pairs: analysis_sql.REPLY_MOOD_PAIRS,
    analysis.rate_by_reply_depth: analysis_sql.RATES_BY_REPLY_DEPTH,
    analysis.branch_sentiment: analysis_sql.BRANCH_RATES,
    quality.saved_model_auc: quality_sql.AREAS_UNDER_ROC,
    quality.roc_curve: quality_sql.ROC_POINTS,
    quality.cutoff_sweep: quality_sql.CUTOFF_ERRORS,
    quality.calibration_bins: quality_sql.CALIBRATION_BINS,
    quality.model_quality_by_month: quality_sql.QUALITY_BY_MONTH,
    quality.corrected_monthly_rates: quality_sql.CORRECTED_MONTHLY_RATES,
    quality.term_label_association: quality_sql.TERM_LABEL_ASSOCIATION,
    training.fit_vocabulary: training_sql.VOCABULARY,
    training.build_training_sets: training_sql.TRAINING_SETS,
    streams.stream_sentiment_job: deliveries_sql.REPORTS_ON_MERGED_TABLES,
    streams.stream_ingest_comments: streams_sql.DISTINCT_COMMENT_RECORDS,
    streams.stream_latest_comments: streams_sql.LATEST_COMMENT_FLAGS,
    streams.stream_score_comments: streams_sql.SCORED_ROWS,
    streams.stream_rate_by_day: streams_sql.DAILY_RATES,
    streams.stream_state_windows: streams_sql.STATE_WINDOWS,
    streams.stream_top_titles: streams_sql.TOP_TITLES,
    streams.stream_thread_bursts: streams_sql.THREAD_SESSIONS,
    streams.stream_label_confusion: streams_sql.CONFUSION_MATRIX,
}

FIXED_ROW_QUERIES = [
    reports.rate_overall,
    scoring.sampled_rates,
    inputs.input_audit,
    quality.saved_model_auc,
    quality.cutoff_sweep,
    analysis.score_sentiment_correlation,
    streams.stream_label_confusion,
]

LARGE_JOIN_QUERIES = [
    scoring.score_comments,
    reports.rate_by_state,
    quality.roc_curve,
    analysis.branch_sentiment,
    deliveries.merge_submission_updates,
    streams.stream_rate_by_day,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def results(request, spark, odd_forum):
    """Yield a future for each selected query, running them concurrently since one alone leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.function is test_on_odd_rows
    ]
    pool = ThreadPoolExecutor(4)
    queries = (item.callspec.params["query"] for item in selected_tests)
    yield {query: pool.submit(query, spark, odd_forum) for query in queries}
    pool.shutdown(cancel_futures=True)


@parametrize_queries(REFERENCE_SQL)
def test_on_odd_rows(results, odd_forum, query):
    """Check that the query matches its reference SQL on the edge-case dataset."""
    assert_matches_sql(results[query].result(), REFERENCE_SQL[query], odd_forum)


@parametrize_queries(FIXED_ROW_QUERIES)
def test_matches_sql_on_empty_tables(spark, tmp_path, query):
    data_dir = write_forum_tables(tmp_path)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@parametrize_queries(LARGE_JOIN_QUERIES)
def test_matches_sql_with_broadcast_disabled(spark, odd_forum, no_broadcast, query):
    assert_matches_sql(query(spark, odd_forum), REFERENCE_SQL[query], odd_forum)


def test_shift_day_stories_matches_sql_on_sample_forum(spark, sample_forum):
    stories_df = analysis.shift_day_stories(spark, sample_forum)
    assert_matches_sql(stories_df, analysis_sql.SHIFT_DAY_STORIES, sample_forum)
