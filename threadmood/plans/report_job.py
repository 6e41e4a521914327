"""Job that builds reports directly from a forum's tables, without writing the scored table."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame

from threadmood.functions.polarity import Cutoffs
from threadmood.learning.model import MODEL_TABLES, load_model
from threadmood.operators.comments import filter_by_state_flair
from threadmood.operators.reports import (
    Report,
    get_required_groupings,
    get_report_tallies,
)
from threadmood.operators.scoring import tally_comment_groupings, tally_comments
from threadmood.plans.stages import Run
from threadmood.session import map_concurrently, once
from threadmood.sources.forum import Forum
from threadmood.sources.scratch import materialize


def tally_forum(
    forum: Forum,
    *group_by: str,
    cutoffs: Cutoffs = Cutoffs(),
    only: Column | None = None
) -> DataFrame:
    """Score comments with the forum's saved model and tally them by the `group_by` columns.

    When grouping by `state`, only comments with a state flair are scored.

    `only` filters the comments before scoring. Spark cannot push a filter on the tallies down past
    the scoring step once the join splits hot keys.
    """
    comments = forum.comments if only is None else forum.comments.filter(only)
    if "state" in group_by:
        comments = filter_by_state_flair(comments, forum.states)
    return tally_comments(
        comments, forum.submissions, load_model(forum, cutoffs), *group_by
    )


def run_reports(
    forum: Forum,
    reports: Sequence[Report],
    output_dir: str,
    cutoffs: Cutoffs = Cutoffs(),
) -> list[DataFrame]:
    """Write each report as a stage under `output_dir`, unless it is up to date, and read it back.

    The comments are scored only once, regardless of how many reports need to be built.
    """

    @once
    def get_shared_tallies() -> DataFrame:
        inputs = forum.comments, forum.submissions, load_model(forum, cutoffs)
        return materialize(
            tally_comment_groupings(*inputs, get_required_groupings(reports)), "tallies"
        )

    def get_tallies(report: Report) -> DataFrame:
        if len(reports) == 1:
            return tally_forum(forum, *report.by, cutoffs=cutoffs)
        return get_report_tallies(
            report, get_shared_tallies(), forum.states if "state" in report.by else None
        )

    def publish_report(run: Run, report: Report) -> DataFrame:
        source_tables = ["comments", "submissions", *MODEL_TABLES]
        source_tables += ["us_states"] if "state" in report.by else []
        stage_output = run.stage(
            report.name,
            lambda path: report.write(get_tallies(report), path),
            [run.source(name, forum.path(name)) for name in source_tables],
            {"cutoffs": asdict(cutoffs), **asdict(report)},
        )
        return report.read(forum.spark, stage_output.path)

    with Run(forum.spark, output_dir) as run:
        return map_concurrently(
            forum.spark, lambda report: publish_report(run, report), reports
        )
