"""Queries that backfill each streaming job's output by replaying the stored tables through it."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.learning.model import load_model
from threadmood.operators import intake
from threadmood.sources import schemas
from threadmood.sources.forum import Forum
from threadmood.sources.scratch import new_scratch_path
from threadmood.streaming import comments, labels, reports
from threadmood.streaming.replay import TableReplay, run_backfill
from threadmood.streaming.scoring import MicroBatchScorer
from threadmood.streaming.sentiment_job import build_sentiment_stream


def _build_scorer(forum: Forum) -> MicroBatchScorer:
    return MicroBatchScorer(forum.submissions, load_model(forum))


def stream_sentiment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain all seven reports from streams of new and updated raw comments and submissions."""
    forum = Forum(spark, sf_dir)
    replays = [
        TableReplay(forum.table(name)) for name in ("comment_lines", "submission_lines")
    ]
    stored_dfs = (forum.table("comments"), forum.submissions)
    line_streams = (replays[0].stream, replays[1].stream)
    output_path = new_scratch_path(spark, "live")
    job = build_sentiment_stream(
        stored_dfs, line_streams, load_model(forum), forum.states, output_path
    )
    return run_backfill(job, *replays)


def stream_ingest_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest streamed comment lines and return the valid records, deduplicating redeliveries."""
    replay = TableReplay(Forum(spark, sf_dir).table("comment_lines"))
    ingested_df = run_backfill(
        comments.build_ingestion_stream(replay.stream, new_scratch_path(spark, "live")),
        replay,
    )
    return intake.get_valid_records(ingested_df).select(*schemas.COMMENTS.names)


def stream_latest_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest version of each comment and its flags as edits and re-fetches arrive."""
    forum = Forum(spark, sf_dir)
    replay = TableReplay(forum.comments)
    output_path = new_scratch_path(spark, "live")
    return run_backfill(
        comments.build_latest_comments_stream(
            replay.stream, load_model(forum), output_path
        ),
        replay,
    )


def stream_score_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append streamed comments to the scored table and return it without bodies or n-grams."""
    forum = Forum(spark, sf_dir)
    replay = TableReplay(forum.comments)
    output_path = new_scratch_path(spark, "live")
    job = comments.build_scored_comments_stream(
        replay.stream, _build_scorer(forum), output_path
    )
    scored_df = run_backfill(job, replay).drop("link_id", "body", "ngrams")
    id_cols = ["comment_id", "submission_id"]
    return scored_df.select(*id_cols, *scored_df.drop(*id_cols).columns)


def stream_rate_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the daily report from the stream, updating past days for late-arriving comments."""
    forum = Forum(spark, sf_dir)
    replay = TableReplay(forum.comments)
    output_path = new_scratch_path(spark, "live")
    return run_backfill(
        reports.build_daily_rates_stream(
            replay.stream, _build_scorer(forum), output_path
        ),
        replay,
    )


def stream_state_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sentiment per state over seven-day windows that slide daily, for a live map."""
    forum = Forum(spark, sf_dir)
    replay = TableReplay(forum.comments)
    output_path = new_scratch_path(spark, "live")
    job = reports.build_state_windows_stream(
        replay.stream, _build_scorer(forum), forum.states, output_path
    )
    return run_backfill(job, replay)


def stream_top_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the top ten titles by positive rate and by negative rate from the stream."""
    forum = Forum(spark, sf_dir)
    replay = TableReplay(forum.comments)
    output_path = new_scratch_path(spark, "live")
    return run_backfill(
        reports.build_top_titles_stream(
            replay.stream, _build_scorer(forum), output_path
        ),
        replay,
    )


def stream_thread_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each submission's streamed comments into session windows."""
    forum = Forum(spark, sf_dir)
    replay = TableReplay(forum.comments)
    output_path = new_scratch_path(spark, "live")
    return run_backfill(
        reports.build_thread_sessions_stream(
            replay.stream, _build_scorer(forum), output_path
        ),
        replay,
    )


def stream_label_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each saved classifier's confusion matrix by joining the label and comment streams."""
    forum = Forum(spark, sf_dir)
    replays = (TableReplay(forum.comments), TableReplay(forum.labels))
    output_path = new_scratch_path(spark, "live")
    job = labels.build_confusion_matrix_stream(
        *(replay.stream for replay in replays), load_model(forum), output_path
    )
    return run_backfill(job, *replays)


def stream_model_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the model incrementally on streamed labels and return each version's log losses."""
    forum = Forum(spark, sf_dir)
    replay = TableReplay(forum.labels)
    output_path = new_scratch_path(spark, "live")
    job = labels.build_model_update_stream(
        replay.stream, forum.table("comments"), load_model(forum), output_path
    )
    return run_backfill(job, replay)
