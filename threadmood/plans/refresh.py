"""Incremental refresh of the scored table as deliveries update comments and submissions.

Each refresh step is committed under the delivery's tag and reads only what earlier steps persisted.
After an interruption, reapplying the delivery runs only the missing steps.
"""

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadmood.learning.model import SentimentModel
from threadmood.operators.comments import (
    SUBMISSION_COLUMNS,
    strip_id_prefix,
    prepare_submissions,
)
from threadmood.operators.scoring import SCORED_COLUMNS, score_comments
from threadmood.operators.sieve import BloomFilter
from threadmood.operators.tallies import (
    COUNT_COLUMNS,
    merge_tallies,
    counts_to_rates,
    tally,
)
from threadmood.plans.deliveries import (
    INITIAL_TAG,
    LatestRecordTable,
    delivery_tag,
    split_deliveries,
)
from threadmood.plans.keyed_table import KeyedTable
from threadmood.sources import schemas
from threadmood.sources.scratch import materialize
from threadmood.sources.sizes import repartition_if_small


def _require_no_pending_delivery(
    upstream: KeyedTable, downstream: KeyedTable, tag: str
) -> None:
    """Raise if another delivery is partially applied, since resuming it would undo this one."""
    if pending_tags := set(upstream.tags) - set(downstream.tags) - {tag}:
        raise RuntimeError(
            f"finish {', '.join(sorted(pending_tags))} before applying {tag}"
        )


class DailyReportRefresh:
    """Maintains the latest comment records, their scored rows and the daily report in `base_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        submissions: DataFrame,
        model: SentimentModel,
    ):
        self.submissions = submissions
        self.model = model
        self.comments = LatestRecordTable(
            spark, posixpath.join(base_dir, "comments"), schemas.COMMENTS
        )
        self.scored = KeyedTable(
            spark, posixpath.join(base_dir, "scored"), ["comment_id"]
        )
        self.days = KeyedTable(spark, posixpath.join(base_dir, "days"))

    def start(self, comments: DataFrame) -> None:
        """Score the initial comments and write the first report, unless already committed."""
        if INITIAL_TAG in self.days.tags:
            return
        self.comments.start(comments)
        self.scored.replace(
            self._score(self.comments.table.changes(INITIAL_TAG)), INITIAL_TAG
        )
        self._record(tally(self.scored.changes(INITIAL_TAG), "date"), None, INITIAL_TAG)

    def apply(self, lines: DataFrame, delivery: int) -> None:
        """Score only the comments that a delivery inserts or updates, and adjust the daily counts."""
        tag = delivery_tag(delivery)
        if tag in self.days.tags:
            return
        _require_no_pending_delivery(self.comments.table, self.days, tag)
        self.comments.apply(lines, tag)
        changed = self.comments.table.changes(tag)
        changed_ids = changed.select(col("id").alias("comment_id"))
        self.scored.upsert(self._score(changed), tag, remove=changed_ids)

        stale_counts = tally(self.scored.read(before=tag, keys=changed_ids), "date")
        adjusted_counts = (
            self.days.read()
            .select("date", *COUNT_COLUMNS)
            .unionByName(
                stale_counts.withColumns({name: -col(name) for name in COUNT_COLUMNS})
            )
            .unionByName(tally(self.scored.changes(tag), "date"))
        )
        self._record(
            merge_tallies(adjusted_counts, "date").filter(col("n_comments") > 0),
            delivery,
            tag,
        )

    def apply_deliveries(self, lines: DataFrame) -> None:
        """Apply each delivery in order, resuming from the first incomplete one."""
        for delivery, batch in split_deliveries(lines).items():
            self.apply(batch, delivery)

    def history(self) -> DataFrame:
        """Return every report snapshot, identified by `after_delivery` (null for the initial load)."""
        return counts_to_rates(
            reduce(DataFrame.union, map(self.days.changes, self.days.tags))
        )

    def _score(self, comments: DataFrame) -> DataFrame:
        return score_comments(
            repartition_if_small(comments), self.submissions, self.model
        )

    def _record(self, daily_counts: DataFrame, delivery: int | None, tag: str) -> None:
        after_delivery = lit(delivery).cast("int").alias("after_delivery")
        self.days.replace(daily_counts.select(after_delivery, "*"), tag)


class SubmissionRefresh:
    """Maintains the latest submission records and their scored comments in `base_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        comments: DataFrame,
        model: SentimentModel,
    ):
        self.comments = comments
        self.model = model
        self.submissions = LatestRecordTable(
            spark, posixpath.join(base_dir, "submissions"), schemas.SUBMISSIONS
        )
        self.scored = KeyedTable(
            spark, posixpath.join(base_dir, "scored"), ["submission_id"]
        )

    def start(self, submissions: DataFrame) -> None:
        """Score the comments of the initial submissions, unless already committed."""
        if INITIAL_TAG in self.scored.tags:
            return
        self.submissions.start(submissions)
        initial_submissions = self.submissions.table.changes(INITIAL_TAG)
        self.scored.replace(
            score_comments(self.comments, initial_submissions, self.model), INITIAL_TAG
        )

    def apply(self, lines: DataFrame, tag: str) -> None:
        """Upsert submissions and update the scored rows.

        Rows that are already scored only get the new submission title and score. The model runs
        only on previously unmatched comments whose submission arrives in this batch.
        """
        if tag in self.scored.tags:
            return
        _require_no_pending_delivery(self.submissions.table, self.scored, tag)
        self.submissions.apply(lines, tag)
        changed = self.submissions.table.changes(tag)
        previous = materialize(
            self.submissions.table.read(before=tag, keys=changed), "earlier"
        )

        updates = prepare_submissions(changed).subtract(prepare_submissions(previous))
        updated_rows = self.scored.amended(materialize(updates, "edited")).select(
            *SCORED_COLUMNS
        )
        inserts = materialize(changed.join(previous, "id", "left_anti"), "arrived")
        keyed_comments = self.comments.withColumn(
            "submission_id", strip_id_prefix("link_id")
        )
        candidates = BloomFilter(
            prepare_submissions(inserts).select("submission_id")
        ).passed(keyed_comments)
        newly_scored = score_comments(
            candidates.drop("submission_id"), inserts, self.model
        )
        self.scored.upsert(updated_rows.union(newly_scored), tag)

    def rates_by_submission(self) -> DataFrame:
        """Return every submission with `is_new`, its scored row count and its sentiment rates."""
        column_mapping = {"id": "submission_id", "score": "submission_score"}
        renamed = self.submissions.table.read().withColumnsRenamed(column_mapping)
        current = renamed.select(*SUBMISSION_COLUMNS, "is_new")
        with_counts = current.join(
            tally(self.scored.read(), "submission_id"), "submission_id", "left"
        )
        return counts_to_rates(with_counts.fillna(0, list(COUNT_COLUMNS)))
