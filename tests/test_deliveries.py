"""Tests for applying deliveries: conflict resolution, idempotency and failure recovery."""

import datetime

import pytest

from tests.compare import assert_same_rows
from tests.forums import (
    SECONDS_PER_DAY,
    NEW_YEAR_EPOCH,
    make_comment,
    make_line_rows,
    make_submission,
    table,
    write_forum_tables,
)
from tests.plans import count_shuffled_rows
from tests.stops import stopped_at
from threadmood.learning.model import load_model, model_from_tables
from threadmood.plans.deliveries import LatestRecordTable, LabelTable
from threadmood.plans.refresh import DailyReportRefresh, SubmissionRefresh
from threadmood.sources import schemas
from threadmood.sources.forum import Forum


def test_upsert_keeps_latest_record_and_failed_commit_preserves_table(spark, tmp_path):
    def read_stored_rows():
        stored_df = LatestRecordTable(
            spark, str(tmp_path), schemas.COMMENTS
        ).table.read()
        return stored_df.select("id", "body", "from_delivery", "is_new").collect()

    first_delivery = [
        make_comment("a", "tie", retrieved_on=5),
        make_comment("n", "undated", retrieved_on=None),
    ]
    # The last line is deliberately malformed.
    second_delivery = [
        make_comment("a", "stale", retrieved_on=4),
        make_comment("n", None),
        '{"id": "b", "bo',
    ]
    lines_df = table(
        spark, "comment_lines", make_line_rows(first_delivery, second_delivery)
    )
    comments = LatestRecordTable(spark, str(tmp_path), schemas.COMMENTS)
    comments.start(
        table(
            spark,
            "comments",
            [make_comment("a", retrieved_on=5), make_comment("b")] * 2,
        )
    )

    with stopped_at("table", "delivery-2"):
        comments.apply_deliveries(lines_df)
    unchanged_rows = [("a", "tie", 1, False), ("b", "good", None, False)]
    assert_same_rows(read_stored_rows(), [*unchanged_rows, ("n", "undated", 1, True)])

    comments = LatestRecordTable(spark, str(tmp_path), schemas.COMMENTS)
    comments.apply_deliveries(lines_df)
    comments.apply(lines_df, "sent-again")
    assert_same_rows(read_stored_rows(), [*unchanged_rows, ("n", None, 2, True)])
    assert comments.table.changes("sent-again").count() == 0
    assert [
        row.line for row in comments.quarantine("delivery-2").collect()
    ] == second_delivery[-1:]


def test_numerically_equal_ids_remain_distinct(spark, tmp_path):
    comments = LatestRecordTable(spark, str(tmp_path), schemas.COMMENTS)
    comments.start(table(spark, "comments", []))
    comments.apply(
        table(spark, "comment_lines", make_line_rows(['{"id":12e3}', '{"id":1.2e4}'])),
        "first",
    )
    assert_same_rows(
        comments.table.read().select("id").collect(), zip(["12e3", "1.2e4"])
    )


def test_label_correction_replaces_all_previous_labels(spark, tmp_path):
    labels = LabelTable(spark, str(tmp_path))
    labels.start(
        table(spark, "hand_labels", [("a", "1"), ("a", "0"), ("b", "1"), (None, "1")])
    )
    lines_df = table(
        spark, "label_lines", make_line_rows(["a,-1", "a,", "n,0", ",0"], ["n,1"])
    )
    labels.apply_deliveries(lines_df)
    labels.apply(lines_df, "sent-again")
    assert_same_rows(
        labels.table.read().collect(),
        [
            ("a", None, "replaced"),
            ("b", "1", "kept"),
            (None, "1", "kept"),
            ("n", "1", "added"),
        ],
    )


def test_refresh_resumes_after_failure_without_double_counting(spark, tmp_path):
    edit_fields = {"retrieved_on": 2}
    initial_comments = [
        make_comment("a"),
        make_comment("b", created_utc=NEW_YEAR_EPOCH + SECONDS_PER_DAY),
        make_comment("same", "bad"),
    ]
    line_rows = make_line_rows(
        [
            make_comment("a", "bad", created_utc=None, **edit_fields),
            make_comment("b", "good /s", **edit_fields),
        ],
        [make_comment("late", "good"), make_comment("a", "stale")],
    )
    forum_dir = write_forum_tables(
        tmp_path / "forum",
        comments=initial_comments,
        submissions=[make_submission("s1")],
        comment_lines=line_rows,
    )
    forum = Forum(spark, forum_dir)

    def run_refresh(first_delivery=1):
        job = DailyReportRefresh(
            spark, str(tmp_path / "job"), forum.submissions, load_model(forum)
        )
        job.start(forum.comments)
        job.apply_deliveries(
            forum.table("comment_lines").filter(f"delivery >= {first_delivery}")
        )
        return job

    for step in ("scored", "days"):
        with stopped_at(step, "delivery-1"):
            run_refresh()
    with pytest.raises(RuntimeError, match="finish delivery-1"):
        run_refresh(first_delivery=2)
    job = run_refresh()

    jan_1 = datetime.date(2018, 1, 1)
    jan_2 = datetime.date(2018, 1, 2)
    assert_same_rows(
        job.history().collect(),
        [
            *[(None, jan_1, 2, 0.5, 0.5), (None, jan_2, 1, 1.0, 0.0)],
            *[(1, jan_1, 1, 0.0, 1.0), (1, None, 1, 0.0, 1.0)],
            *[(2, jan_1, 2, 0.5, 0.5), (2, None, 1, 0.0, 1.0)],
        ],
    )
    assert [row.comment_id for row in job.scored.changes("delivery-2").collect()] == [
        "late"
    ]


def test_submission_updates_score_only_previously_unmatched_comments(spark, tmp_path):
    def make_job_with_intercept(intercept):
        intercepts_df = table(spark, "model_intercepts", [("m", intercept, intercept)])
        model = model_from_tables(table(spark, "model_terms", []), intercepts_df)
        return SubmissionRefresh(spark, str(tmp_path), comments_df, model)

    comments_df = table(
        spark,
        "comments",
        [make_comment("old"), make_comment("waiting", link_id="t3_s2")],
    )
    make_job_with_intercept(9.0).start(
        table(spark, "submissions", [make_submission("s1")])
    )
    line_rows = make_line_rows(
        [
            make_submission("s1", "Edited", score=7),
            make_submission("s2"),
            make_submission("s3"),
        ]
    )
    never_flagging_job = make_job_with_intercept(-9.0)
    for tag in ("first", "first", "sent-again"):
        never_flagging_job.apply(table(spark, "submission_lines", line_rows), tag)

    assert_same_rows(
        never_flagging_job.rates_by_submission().collect(),
        [
            ("s1", "Edited", 7, False, 1, 1.0, 1.0),
            ("s2", "Title", 1, True, 1, 0.0, 0.0),
            ("s3", "Title", 1, True, 0, None, None),
        ],
    )


def test_initial_load_avoids_shuffling_unique_comments(
    spark, tmp_path, monkeypatch, no_broadcast
):
    unique_comments = [make_comment(str(n)) for n in range(1_000)]
    initial_df = table(
        spark,
        "comments",
        [
            *unique_comments,
            unique_comments[3],
            make_comment("7", "edited", retrieved_on=2),
        ],
    )
    comments = LatestRecordTable(spark, str(tmp_path), schemas.COMMENTS)
    written_dfs = []
    monkeypatch.setattr(
        comments.table, "replace", lambda df, tag: written_dfs.append(df)
    )
    comments.start(initial_df)

    assert count_shuffled_rows(written_dfs[0], "body") < 50
    expected = [(str(n), "edited" if n == 7 else "good") for n in range(1_000)]
    assert_same_rows(written_dfs[0].select("id", "body").collect(), expected)


def test_submission_updates_shuffle_only_affected_comments(
    spark, tmp_path, monkeypatch, no_broadcast
):
    initial_comments = [
        make_comment(str(n), link_id=f"t3_s{n % 100}") for n in range(1_000)
    ]
    initial_submissions = [make_submission(f"s{n}") for n in range(1, 100)]
    forum = Forum(
        spark,
        write_forum_tables(
            tmp_path / "forum",
            comments=initial_comments,
            submissions=initial_submissions,
        ),
    )
    comments_df = forum.table("comments")
    written_dfs = []
    job = SubmissionRefresh(
        spark, str(tmp_path / "job"), comments_df, load_model(forum)
    )
    job.start(forum.submissions)
    monkeypatch.setattr(job.scored, "upsert", lambda df, tag: written_dfs.append(df))
    line_rows = make_line_rows(
        [make_submission("s0", "Late"), make_submission("s1", "Edited")]
    )
    job.apply(table(spark, "submission_lines", line_rows), "first")

    assert count_shuffled_rows(written_dfs[0], "ngrams") == 10
    assert count_shuffled_rows(written_dfs[0], "body") == 20
    assert_same_rows(
        written_dfs[0].groupBy("title").count().collect(),
        [("Late", 10), ("Edited", 10)],
    )
