"""Sentiment reports on comments scored by the saved model, run individually or as a full job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmood.functions.polarity import Cutoffs
from threadmood.operators import charts, reports
from threadmood.operators.tallies import counts_to_rates
from threadmood.plans.report_job import run_reports, tally_forum
from threadmood.plans.sentiment_job import JobSettings, run_with_saved_model
from threadmood.sources.files import read_csv, write_csv
from threadmood.sources.forum import Forum
from threadmood.sources.scratch import new_scratch_path


def _build_reports(
    spark: SparkSession, sf_dir: str, *wanted: reports.Report
) -> list[DataFrame]:
    return run_reports(Forum(spark, sf_dir), wanted, new_scratch_path(spark, "reports"))


def rate_overall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of scored comments and their overall positive and negative rates."""
    return _build_reports(spark, sf_dir, reports.OVERALL)[0]


def rate_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the positive and negative rates for each UTC day."""
    return _build_reports(spark, sf_dir, reports.BY_DAY)[0]


def rate_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the positive and negative rates for each state named in author flairs."""
    return _build_reports(spark, sf_dir, reports.BY_STATE)[0]


def rate_by_submission_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sentiment rates grouped by the parent submission's score."""
    return _build_reports(spark, sf_dir, reports.BY_SUBMISSION_SCORE)[0]


def rate_by_comment_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sentiment rates grouped by comment score."""
    return _build_reports(spark, sf_dir, reports.BY_COMMENT_SCORE)[0]


def top_positive_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten titles with the highest rate of positive comments."""
    return _build_reports(spark, sf_dir, reports.TOP_POSITIVE)[0]


def top_negative_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten titles with the highest rate of negative comments."""
    return _build_reports(spark, sf_dir, reports.TOP_NEGATIVE)[0]


def rate_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sentiment rates per UTC month, written to a single CSV file like the daily report."""
    return _build_reports(
        spark, sf_dir, reports.make_rate_report("month_data", "month")
    )[0]


def rate_by_title(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sentiment rates for every title, not just the top ten."""
    return counts_to_rates(tally_forum(Forum(spark, sf_dir), "title"))


def rate_by_title_from_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the rates by title through CSV part files, as they are too large for one file."""
    title_rates_df = rate_by_title(spark, sf_dir)
    path = new_scratch_path(spark, "titles")
    write_csv(title_rates_df, path)
    return read_csv(spark, f"{path}/*.csv", title_rates_df.schema)


def rate_by_flair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sentiment rates per flair text, to show what the state report's exact match omits."""
    has_flair = col("author_flair_text").isNotNull()
    return counts_to_rates(
        tally_forum(Forum(spark, sf_dir), "author_flair_text", only=has_flair)
    )


def rate_by_true_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily report, excluding dates known to be invalid."""
    return charts.exclude_dates(rate_by_day(spark, sf_dir))


def rate_by_mapped_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the state report, excluding regions that are not shown on the maps."""
    return charts.exclude_states(rate_by_state(spark, sf_dir))


def state_map_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the metrics for the positive, negative and gap maps from the stored state report."""
    return charts.compute_state_map_metrics(rate_by_state(spark, sf_dir))


def full_range_map_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the map metrics with full-range colour scales, so no state is out of range."""
    return charts.compute_state_map_metrics(
        rate_by_state(spark, sf_dir), charts.FULL_RANGE_SCALES
    )


def rate_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build time series and scatter plot points from the stored daily and score reports."""
    report_specs = reports.BY_DAY, reports.BY_SUBMISSION_SCORE, reports.BY_COMMENT_SCORE
    return charts.build_chart_points(*_build_reports(spark, sf_dir, *report_specs))


def _run_with_each_cutoff(
    spark: SparkSession, sf_dir: str, *all_cutoffs: Cutoffs
) -> DataFrame:
    forum = Forum(spark, sf_dir)
    output_path = new_scratch_path(spark, "job")
    input_paths = forum.path("comments"), forum.path("submissions"), sf_dir
    for cutoffs in all_cutoffs:
        settings = JobSettings(cutoffs, states=forum.path("us_states"))
        job_run = run_with_saved_model(spark, *input_paths, output_path, settings)
    return reports.read_all_reports(spark, job_run.paths)


def sentiment_job_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the sentiment job with the saved model and return all seven stored reports."""
    return _run_with_each_cutoff(spark, sf_dir, Cutoffs())


def rerun_with_new_cutoffs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerun a completed job with both thresholds raised to 0.5 and return all seven reports.

    The second run rebuilds the outputs that depend on the thresholds, and the third is a no-op.
    """
    raised_cutoffs = Cutoffs(pos=0.5, neg=0.5)
    return _run_with_each_cutoff(
        spark, sf_dir, Cutoffs(), raised_cutoffs, raised_cutoffs
    )
