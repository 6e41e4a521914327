"""Streaming sentiment job: update the scored table and reports from raw comments and submissions.

Comments and submissions are deduplicated to their most recently fetched version. A comment stays
pending and unscored until its submission arrives. Report aggregates are updated incrementally by
adding the scored rows that a batch writes and subtracting those it replaces.

Each step commits under the batch's tag and reads only what earlier steps committed, so retries are
idempotent: a batch that is rerun after an interruption executes only the missing steps.
"""

import posixpath
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from threadmood.learning.model import SentimentModel
from threadmood.operators.comments import (
    is_scorable,
    strip_id_prefix,
    prepare_submissions,
)
from threadmood.operators.reports import (
    REPORTS,
    TOP_POSITIVE,
    Report,
    get_required_groupings,
    read_all_reports,
    get_report_tallies,
)
from threadmood.operators.scoring import SCORED_COLUMNS, SCORED_SCHEMA, score_comments
from threadmood.operators.sieve import BloomFilter
from threadmood.operators.skew import join_skewed
from threadmood.operators.tallies import COUNT_COLUMNS, select_grouping, tally_groupings
from threadmood.plans.deliveries import INITIAL_TAG, LatestRecordTable
from threadmood.plans.keyed_table import KeyedTable
from threadmood.plans.stages import Run, VersionedInput, get_current_path
from threadmood.session import map_concurrently, run_concurrently
from threadmood.sources import schemas
from threadmood.sources.scratch import materialize
from threadmood.sources.sizes import can_broadcast, repartition_if_small
from threadmood.streaming.leaders import TitleLeaderboard
from threadmood.streaming.live import StreamingTable, create_foreach_batch_writer

# submission_id comes first so that all comments on a submission can be read from one bucket.
_KEY_COLUMNS = ["submission_id", "comment_id"]


def build_sentiment_stream(
    initial_dfs: tuple[DataFrame, DataFrame],
    line_streams: tuple[DataFrame, DataFrame],
    model: SentimentModel,
    states: DataFrame,
    output_dir: str,
) -> StreamingTable:
    """Bootstrap the job from `initial_dfs` and update it from the raw lines in `line_streams`.

    Both arguments are (comments, submissions) pairs. Reading the result returns all seven reports
    as one DataFrame. Use `plans.stages.get_current_path` to locate each report's CSV directory and
    `StreamingSentimentJob` to access the scored and quarantine tables.
    """
    spark = states.sparkSession
    job = StreamingSentimentJob(spark, output_dir, model, states)
    job.start(*initial_dfs)
    comments, submissions = (
        stream.withColumn("is_comment", lit(stream is line_streams[0]))
        for stream in line_streams
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        source_dfs = (
            batch_df.filter(col("is_comment") == flag).drop("is_comment")
            for flag in (True, False)
        )
        job.apply(*source_dfs, tag)

    def read_reports() -> DataFrame:
        paths = {
            report.name: get_current_path(spark, output_dir, report.name)
            for report in REPORTS
        }
        return read_all_reports(spark, paths)

    return StreamingTable(
        create_foreach_batch_writer(
            comments.unionByName(submissions), output_dir, process_batch
        ),
        read_reports,
    )


class StreamingSentimentJob:
    """Manages the streaming job's tables under one directory and applies micro-batches to them."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: SentimentModel,
        states: DataFrame,
    ):
        table_path = partial(posixpath.join, output_dir)
        self.spark = spark
        self.folder = output_dir
        self.model = model
        self.states = states
        self.comments = LatestRecordTable(
            spark, table_path("comments"), schemas.COMMENTS
        )
        self.submissions = LatestRecordTable(
            spark, table_path("submissions"), schemas.SUBMISSIONS
        )
        self.scored = KeyedTable(
            spark, table_path("scored"), _KEY_COLUMNS, SCORED_SCHEMA
        )
        self._waiting = KeyedTable(spark, table_path("waiting"), _KEY_COLUMNS)
        self._titles = KeyedTable(spark, table_path("titles"), ["title"])
        self._totals = KeyedTable(spark, table_path("totals"))
        sort_order = [desc("rate"), asc_nulls_last("title")]
        self._leaders = TitleLeaderboard(
            table_path("leaders"),
            self._titles,
            sort_order,
            TOP_POSITIVE.size,
            TOP_POSITIVE.min_comments,
        )

    def start(self, comments: DataFrame, submissions: DataFrame) -> None:
        """Run the initial load and scoring unless already committed, then publish the reports."""
        if INITIAL_TAG not in self._totals.tags:
            run_concurrently(
                self.spark,
                lambda: self.comments.start(comments),
                lambda: self.submissions.start(submissions),
            )
            latest_comments = repartition_if_small(
                self.comments.table.changes(INITIAL_TAG)
            )
            latest_submissions = self.submissions.table.changes(INITIAL_TAG)
            run_concurrently(
                self.spark,
                lambda: self.scored.replace(
                    score_comments(latest_comments, latest_submissions, self.model),
                    INITIAL_TAG,
                ),
                lambda: self._waiting.replace(
                    _get_unmatched_comments(
                        _add_key_columns(latest_comments), latest_submissions
                    ),
                    INITIAL_TAG,
                ),
            )
            self._count(INITIAL_TAG)
        self._publish()

    def apply(
        self, comment_lines: DataFrame, submission_lines: DataFrame, tag: str
    ) -> None:
        """Ingest one micro-batch of raw lines and publish the updated reports."""
        if tag not in self._totals.tags:
            run_concurrently(
                self.spark,
                lambda: self.comments.apply(comment_lines, tag),
                lambda: self.submissions.apply(submission_lines, tag),
            )
            if tag not in self._waiting.tags:
                self._score(tag)
            self._count(tag)
        self._publish()

    def _score(self, tag: str) -> None:
        """Score new, changed and newly matched comments, and apply submission edits to the rest."""
        comments = self.comments.table
        submissions = self.submissions.table
        changed_comments = _add_key_columns(comments.changes(tag))
        fetched_submissions = prepare_submissions(submissions.changes(tag))
        stale_keys, changed_submissions = run_concurrently(
            self.spark,
            lambda: materialize(
                _add_key_columns(comments.replaced(tag)).select(*_KEY_COLUMNS),
                "outdated",
            ),
            lambda: materialize(
                fetched_submissions.subtract(
                    prepare_submissions(submissions.replaced(tag))
                ),
                "edited",
            ),
        )
        newly_matched_comments = self._waiting.read(keys=changed_submissions).join(
            stale_keys, _KEY_COLUMNS, "left_anti"
        )
        comments_to_score = materialize(
            changed_comments.unionByName(newly_matched_comments), "due"
        )
        submission_ids = comments_to_score.select(col("submission_id").alias("id"))
        linked_submissions = materialize(
            submissions.read(keys=submission_ids), "linked-submissions"
        )

        keys_to_update = (
            self.scored.read(keys=changed_submissions)
            .select(*_KEY_COLUMNS)
            .join(stale_keys, _KEY_COLUMNS, "left_anti")
        )
        updates_df = join_skewed(
            materialize(keys_to_update, "kept"), changed_submissions, "submission_id"
        )
        amended_df = self.scored.amended(materialize(updates_df, "moves"))
        newly_scored_df = score_comments(
            repartition_if_small(comments_to_score.drop(*_KEY_COLUMNS)),
            linked_submissions,
            self.model,
        )
        self.scored.upsert(
            newly_scored_df.union(amended_df.select(*SCORED_COLUMNS)),
            tag,
            remove=stale_keys,
        )
        resolved_keys = stale_keys.union(newly_matched_comments.select(*_KEY_COLUMNS))
        self._waiting.upsert(
            _get_unmatched_comments(comments_to_score, linked_submissions),
            tag,
            remove=resolved_keys,
        )

    def _count(self, tag: str) -> None:
        """Apply the batch's count deltas to the aggregates.

        The number of titles grows with the forum, so only the changed titles are updated.
        """
        groupings = get_required_groupings(REPORTS)
        added_counts, removed_counts = (
            tally_groupings(df, groupings)
            for df in (self.scored.changes(tag), self.scored.replaced(tag))
        )
        negated_counts = removed_counts.withColumns(
            {column: -col(column) for column in COUNT_COLUMNS}
        )
        delta_df = materialize(added_counts.union(negated_counts), "tally-changes")
        self._titles.add(select_grouping(delta_df, TOP_POSITIVE.by), tag)
        self._leaders.update(tag)

        top_titles = self._titles.read(keys=self._leaders.read())
        title_counts = top_titles.withColumn("grouping", lit("title"))
        combined_df = (
            delta_df.unionByName(self._totals.read()) if self._totals.tags else delta_df
        )
        combined_df = combined_df.filter("grouping != 'title'").unionByName(
            title_counts, allowMissingColumns=True
        )
        totals_df = combined_df.groupBy(*combined_df.drop(*COUNT_COLUMNS).columns).agg(
            *(F.sum(column).alias(column) for column in COUNT_COLUMNS)
        )
        self._totals.replace(totals_df.filter(col("n_comments") > 0), tag)

    def _publish(self) -> None:
        totals_df = self._totals.read()
        totals_input = VersionedInput("totals", self.folder, self._totals.tags[-1])

        def publish_report(report: Report) -> None:
            write_report = partial(
                report.write, get_report_tallies(report, totals_df, self.states)
            )
            run.stage(report.name, write_report, [totals_input], asdict(report))

        with Run(self.spark, self.folder) as run:
            map_concurrently(self.spark, publish_report, REPORTS)


def _add_key_columns(comments: DataFrame) -> DataFrame:
    key_columns = strip_id_prefix("link_id").alias("submission_id"), col("id").alias(
        "comment_id"
    )
    return comments.select(*schemas.COMMENTS.names, *key_columns)


def _get_unmatched_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the scorable comments that have no matching submission.

    `comments` must include the columns added by `_add_key_columns`.
    """
    scorable_df = comments.filter(is_scorable() & col("submission_id").isNotNull())
    submission_ids = prepare_submissions(submissions).select("submission_id")
    if not can_broadcast(submission_ids):
        # Few comments are unmatched, so prefilter on the join key to avoid shuffling all the text.
        missing_ids = (
            comments.select("submission_id").distinct().exceptAll(submission_ids)
        )
        scorable_df = BloomFilter(
            materialize(missing_ids, "missing-submissions")
        ).passed(scorable_df)
    return join_skewed(
        scorable_df, submission_ids, "submission_id", "left_anti", left_keys=comments
    )
