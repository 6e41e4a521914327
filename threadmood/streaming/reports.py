"""Streaming reports on comments. Each micro-batch reads and rewrites only the groups it affects."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_sub, explode, lit, sequence

from threadmood.operators.bursts import (
    MAX_GAP_SECONDS,
    tally_partial_bursts,
    merge_bursts,
)
from threadmood.operators.comments import join_submissions, filter_by_state_flair
from threadmood.operators.scoring import flag_scorable
from threadmood.operators.stories import rate_sort_order
from threadmood.operators.tallies import COUNTS_SCHEMA, merge_tallies, counts_to_rates
from threadmood.sources.scratch import materialize
from threadmood.streaming.leaders import TitleLeaderboard
from threadmood.streaming.live import (
    StreamingTable,
    create_foreach_batch_writer,
    open_keyed_table,
)
from threadmood.streaming.scoring import MicroBatchScorer


def build_daily_rates_stream(
    comments: DataFrame, scorer: MicroBatchScorer, output_dir: str
) -> StreamingTable:
    """Maintain the count and rates per `date`. Late comments update their date, however old."""
    daily_table = open_keyed_table(
        comments, output_dir, "table", ["date"], f"date date, {COUNTS_SCHEMA}"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        daily_table.add(scorer.tally(batch_df, "date"), tag)

    return StreamingTable(
        create_foreach_batch_writer(comments, output_dir, process_batch),
        lambda: counts_to_rates(daily_table.read()),
    )


def build_state_windows_stream(
    comments: DataFrame,
    scorer: MicroBatchScorer,
    states: DataFrame,
    output_dir: str,
    window_days: int = 7,
) -> StreamingTable:
    """Maintain the count and rates per `state` in sliding windows starting at each UTC midnight."""
    key_columns = ["state", "window_start"]
    schema = f"state string, window_start date, {COUNTS_SCHEMA}"
    windows_table = open_keyed_table(comments, output_dir, "table", key_columns, schema)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        daily_df = scorer.tally(
            filter_by_state_flair(batch_df, states), "state", "date"
        ).dropna(subset="date")
        exploded_df = daily_df.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        windows_table.add(
            merge_tallies(
                exploded_df, "state", date_sub("date", "age").alias(key_columns[1])
            ),
            tag,
        )

    return StreamingTable(
        create_foreach_batch_writer(comments, output_dir, process_batch),
        lambda: counts_to_rates(windows_table.read()),
    )


def build_top_titles_stream(
    comments: DataFrame,
    scorer: MicroBatchScorer,
    output_dir: str,
    size: int = 10,
    min_comments: int = 5,
) -> StreamingTable:
    """Maintain the top `size` titles, ordered as in `rank_by_rate`.

    Counts are stored for every title, so one that drops out of the ranking can re-enter it.
    """
    titles_table = open_keyed_table(
        comments, output_dir, "details", ["title"], f"title string, {COUNTS_SCHEMA}"
    )
    sort_order = rate_sort_order("title")
    leaderboard = TitleLeaderboard(
        posixpath.join(output_dir, "table"),
        titles_table,
        sort_order,
        size,
        min_comments,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        titles_table.add(scorer.tally(batch_df, "title"), tag)
        leaderboard.update(tag)

    return StreamingTable(
        create_foreach_batch_writer(comments, output_dir, process_batch),
        leaderboard.read,
    )


def build_thread_sessions_stream(
    comments: DataFrame,
    scorer: MicroBatchScorer,
    output_dir: str,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> StreamingTable:
    """Maintain the time range, count and rates of each thread session (burst), including open ones.

    Without a watermark, Spark's session windows would rewrite all sessions after every micro-batch.
    Instead, each batch is merged with the stored sessions of only the submissions it affects.
    """
    schema = f"submission_id string, first_utc bigint, last_utc bigint, {COUNTS_SCHEMA}"
    sessions_table = open_keyed_table(
        comments, output_dir, "table", ["submission_id"], schema
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        thread_counts_df = tally_partial_bursts(
            flag_scorable(batch_df, scorer.model), max_gap_seconds
        )
        matched_df = join_submissions(
            thread_counts_df, scorer.submissions_of(batch_df), batch_df
        )
        partial_sessions_df = materialize(
            matched_df.select(*thread_counts_df.columns), "burst-pieces"
        )
        sessions_table.upsert(
            merge_bursts(
                partial_sessions_df.unionByName(
                    sessions_table.read(keys=partial_sessions_df)
                ),
                max_gap_seconds,
            ),
            tag,
        )

    return StreamingTable(
        create_foreach_batch_writer(comments, output_dir, process_batch),
        lambda: counts_to_rates(sessions_table.read()),
    )
