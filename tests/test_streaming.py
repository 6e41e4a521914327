"""Tests for streaming tables with late data, redelivered records and mid-batch failures."""

import datetime
from itertools import count

import pytest

from tests.compare import assert_same_rows
from tests.forums import (
    INVALID_DAY_EPOCH,
    MODEL_INTERCEPTS,
    MODEL_TERMS,
    NEW_YEAR_EPOCH,
    make_comment,
    make_line_rows,
    make_submission,
    table,
    write_rows,
)
from tests.stops import stopped_at
from threadmood.learning.model import (
    MODEL_TABLES,
    JoinedModel,
    load_model,
    model_from_tables,
)
from threadmood.learning.vocabulary import MAX_TERMS
from threadmood.operators import intake
from threadmood.sources.forum import TABLE_SCHEMAS, Forum
from threadmood.streaming import comments, labels, reports
from threadmood.streaming.replay import read_parquet_stream
from threadmood.streaming.scoring import MicroBatchScorer
from threadmood.streaming.sentiment_job import (
    StreamingSentimentJob,
    build_sentiment_stream,
)


class FileStreamSource:
    """Parquet streaming source in which each `arrive` call writes one file, read as one micro-batch."""

    def __init__(self, spark, base_dir, name):
        self.folder = base_dir / name
        self.name = name
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), TABLE_SCHEMAS[name], files_per_batch=1
        )

    def arrive(self, *rows):
        write_rows(self.folder / f"{next(self.numbers)}.parquet", self.name, rows)


def build_tiny_model(spark, **options):
    terms, intercepts = zip(MODEL_TABLES, (MODEL_TERMS, MODEL_INTERCEPTS))
    return model_from_tables(table(spark, *terms), table(spark, *intercepts), **options)


@pytest.fixture(params=[100, 0], ids=["broadcast", "joined"])
def model(request, spark):
    return build_tiny_model(spark, max_broadcast_terms=request.param)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "comments")


@pytest.fixture
def scorer(spark, model):
    return MicroBatchScorer(table(spark, "submissions", [make_submission("s1")]), model)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "live")


@pytest.mark.parametrize("committed", [False, True])
def test_interrupted_batch_is_counted_exactly_once(inbox, scorer, output, committed):
    inbox.arrive(
        make_comment("a"),
        make_comment("from the future", created_utc=INVALID_DAY_EPOCH),
    )
    with stopped_at("table", "batch-0", committed):
        reports.build_daily_rates_stream(inbox.stream, scorer, output).catch_up()

    inbox.arrive(make_comment("late", "bad"), make_comment("undated", created_utc=None))
    stream = reports.build_daily_rates_stream(inbox.stream, scorer, output)
    stream.catch_up()
    assert_same_rows(
        stream.read().collect(),
        [
            (datetime.date(2018, 1, 1), 2, 0.5, 0.5),
            (datetime.date(2018, 12, 31), 1, 1.0, 0.0),
            (None, 1, 1.0, 0.0),
        ],
    )


def test_late_comment_merges_two_sessions(inbox, scorer, output):
    def run_and_get_sessions():
        stream = reports.build_thread_sessions_stream(inbox.stream, scorer, output)
        stream.catch_up()
        sessions = stream.read().collect()
        return sorted(
            (r.first_utc - NEW_YEAR_EPOCH, r.last_utc - NEW_YEAR_EPOCH, r.n_comments)
            for r in sessions
        )

    inbox.arrive(
        *(
            make_comment("a", created_utc=NEW_YEAR_EPOCH + offset)
            for offset in (0, 3_600, 5_401)
        )
    )
    assert run_and_get_sessions() == [(0, 0, 1), (3_600, 3_600, 1), (5_401, 5_401, 1)]

    inbox.arrive(
        make_comment("late", created_utc=NEW_YEAR_EPOCH + 1_800),
        make_comment("b", created_utc=None),
    )
    with stopped_at("table", "batch-1", committed=True):
        run_and_get_sessions()
    assert run_and_get_sessions() == [(0, 3_600, 3), (5_401, 5_401, 1)]


def test_title_reenters_top_n_with_full_count(spark, inbox, model, output):
    submissions_df = table(
        spark,
        "submissions",
        [make_submission("s1", "One"), make_submission("s2", "Two")],
    )
    stream = reports.build_top_titles_stream(
        inbox.stream, MicroBatchScorer(submissions_df, model), output, 1, 1
    )
    top_rows = []
    for submission_id, bodies in [
        ("s1", ["good", "bad"]),
        ("s2", ["good"]),
        ("s2", ["bad", "bad"]),
    ]:
        inbox.arrive(
            *(make_comment("a", body, link_id=f"t3_{submission_id}") for body in bodies)
        )
        stream.catch_up()
        top_rows.append(
            stream.read()
            .filter("polarity = 'pos'")
            .select("title", "n_comments")
            .first()
        )
    assert list(map(tuple, top_rows)) == [("One", 2), ("Two", 1), ("One", 2)]


def test_pruned_title_ranks_first_after_other_rates_drop(
    spark, inbox, output, monkeypatch
):
    monkeypatch.setattr("threadmood.streaming.leaders.SPARE_PLACES", 1)
    submissions_df = table(
        spark, "submissions", [make_submission(name, name) for name in "abcd"]
    )
    scorer = MicroBatchScorer(submissions_df, build_tiny_model(spark))
    stream = reports.build_top_titles_stream(inbox.stream, scorer, output, 1, 1)
    top_titles = ""
    for names, body in [("abcd", "good"), ("a", "bad"), ("bc", "bad")]:
        inbox.arrive(*(make_comment("x", body, link_id=f"t3_{name}") for name in names))
        stream.catch_up()
        top_titles += stream.read().filter("polarity = 'pos'").first().title
    assert top_titles == "abd"


def test_scored_rows_and_windows_recover_after_failure(spark, inbox, scorer, output):
    states_df = table(spark, "us_states", [("Ohio",)])
    inbox.arrive(
        *[make_comment("a", author_flair_text="Ohio")] * 2, make_comment("b", "bad")
    )

    def fail_and_restart(build_stream):
        with stopped_at("table", "batch-0", committed=True):
            build_stream().catch_up()
        stream = build_stream()
        stream.catch_up()
        return stream.read()

    scored_df = fail_and_restart(
        lambda: comments.build_scored_comments_stream(
            inbox.stream, scorer, f"{output}/rows"
        )
    )
    flags = scored_df.select("comment_id", "pos", "neg").collect()
    assert_same_rows(flags, [("a", 1, 0), ("a", 1, 0), ("b", 0, 1)])
    windows_df = fail_and_restart(
        lambda: reports.build_state_windows_stream(
            inbox.stream, scorer, states_df, output
        )
    )
    window_starts = (
        datetime.date(2018, 1, 1) - datetime.timedelta(days) for days in range(7)
    )
    assert_same_rows(
        windows_df.collect(), [("Ohio", start, 2, 1.0, 0.0) for start in window_starts]
    )


def test_batch_joins_only_referenced_submissions(spark, no_broadcast):
    submissions_df = spark.range(50_000).selectExpr(
        "string(id) AS id", "'Title' AS title", "id AS score"
    )
    batch_df = table(
        spark, "comments", [make_comment("a", link_id="t3_7"), make_comment("b")]
    )
    scorer = MicroBatchScorer(submissions_df, build_tiny_model(spark))
    assert scorer.submissions_of(batch_df).collect() == [("7", "Title", 7)]
    assert scorer.tally(batch_df, "submission_score").collect() == [(7, 1, 1, 0)]


def test_the_live_job_follows_edits_and_late_submissions(spark, tmp_path, output):
    comment_src, submission_src = (
        FileStreamSource(spark, tmp_path, f"{name}_lines")
        for name in ("comment", "submission")
    )
    initial_comments = [
        make_comment("a"),
        make_comment("b"),
        make_comment("w", "bad", link_id="t3_s2"),
    ]
    base_tables = table(spark, "comments", initial_comments), table(
        spark, "submissions", [make_submission("s1", "Old")]
    )
    model = build_tiny_model(spark)
    states_df = table(spark, "us_states", [])

    def run_and_get_positive_rates():
        stream = build_sentiment_stream(
            base_tables,
            (comment_src.stream, submission_src.stream),
            model,
            states_df,
            output,
        )
        stream.catch_up()
        reports_df = stream.read().filter(
            "report IN ('top_positive', 'submission_score')"
        )
        return {row.item: row.positive for row in reports_df.collect()}

    edited = make_comment("a", "good /s", retrieved_on=2)
    stale = make_comment("b", "", retrieved_on=0)
    comment_src.arrive(*make_line_rows([edited, stale]))
    # The last line is deliberately malformed JSON.
    updates = (
        make_submission("s1", "New", score=5),
        make_submission("s2", "Late", score=5),
        "{",
    )
    submission_src.arrive(*make_line_rows(updates))
    with stopped_at("waiting", "batch-0"):
        run_and_get_positive_rates()
    assert run_and_get_positive_rates() == {"New": 1.0, "Late": 0.0, "5": 0.5}

    job = StreamingSentimentJob(spark, output, model, states_df)
    scored_rows = job.scored.read().select("comment_id", "title").collect()
    assert_same_rows(scored_rows, [("b", "New"), ("w", "Late")])
    assert [row.line for row in job.submissions.quarantine("batch-0").collect()] == [
        "{"
    ]


def test_streaming_job_runs_with_broadcast_disabled(
    spark, tmp_path, output, no_broadcast
):
    test_the_live_job_follows_edits_and_late_submissions(spark, tmp_path, output)


def test_stale_record_does_not_overwrite_newer_version(inbox, model, output):
    newer = make_comment("a", None, retrieved_on=9)
    older = make_comment("a", "good", score=3)
    for batch in ([newer], [older, newer]):
        inbox.arrive(*batch)
        stream = comments.build_latest_comments_stream(inbox.stream, model, output)
        stream.catch_up()
    assert_same_rows(stream.read().collect(), [("a", 9, None, None, None, 2)])


def test_deduplicates_redelivered_records(spark, tmp_path, output):
    # `{"id"` is deliberately malformed JSON.
    first = ['{"id":"a","body":"é"}', '{"id"']
    second = [r'{"body":"é","id":"a"}', '{"id"']
    line_rows = make_line_rows(first, [*second, '{"id":"a"}', '{"id":"a","body":""}'])
    source = FileStreamSource(spark, tmp_path, "comment_lines")
    for batch in (line_rows[:2], line_rows):
        source.arrive(*batch)
        stream = comments.build_ingestion_stream(source.stream, output)
        stream.catch_up()

    assert_same_rows(
        intake.get_valid_records(stream.read()).select("body").collect(),
        zip(["é", None, ""]),
    )
    assert [
        row.line for row in intake.get_quarantined_lines(stream.read()).collect()
    ] == ['{"id"'] * 2


def test_joins_labels_and_comments_in_any_arrival_order(
    spark, inbox, model, tmp_path, output
):
    label_src = FileStreamSource(spark, tmp_path, "hand_labels")
    stream = labels.build_confusion_matrix_stream(
        inbox.stream, label_src.stream, model, output
    )
    label_src.arrive(("a", "1"), (None, "1"))
    inbox.arrive(make_comment("b", "bad"))
    stream.catch_up()
    label_src.arrive(("a", "-1"), ("b", "-1"))
    inbox.arrive(make_comment("a"), make_comment("a"), make_comment("a", None))
    stream.catch_up()
    assert_same_rows(
        stream.read().collect(), [("pos", 2, 2, 0, 1), ("neg", 1, 0, 2, 2)]
    )


def test_pairs_are_counted_once_after_failure_between_table_commits(
    spark, inbox, model, tmp_path, output
):
    label_src = FileStreamSource(spark, tmp_path, "hand_labels")

    def run_and_collect():
        stream = labels.build_confusion_matrix_stream(
            inbox.stream, label_src.stream, model, output
        )
        stream.catch_up()
        return stream.read().collect()

    label_src.arrive(("a", "1"))
    inbox.arrive(make_comment("a"))
    run_and_collect()
    label_src.arrive(("a", "-1"))
    inbox.arrive(make_comment("a"))
    with stopped_at("details", "batch-1", committed=True):
        run_and_collect()
    assert_same_rows(run_and_collect(), [("pos", 2, 2, 0, 0), ("neg", 0, 0, 2, 2)])


def test_model_learns_new_terms_and_resumes_after_failure(
    spark, model, tmp_path, output
):
    comments_df = table(
        spark,
        "comments",
        [make_comment("up", "splendid"), make_comment("down", "dreadful")],
    )
    label_src = FileStreamSource(spark, tmp_path, "hand_labels")
    for _ in range(2):
        label_src.arrive(*[("up", "1"), ("down", "-1")] * 40)
    with stopped_at("versions", "batch-0", committed=True):
        labels.build_model_update_stream(
            label_src.stream, comments_df, model, output
        ).catch_up()
    stream = labels.build_model_update_stream(
        label_src.stream, comments_df, model, output
    )
    stream.catch_up()

    metrics = {(row.version, row.polarity): row for row in stream.read().collect()}
    assert sorted(metrics) == [(1, "neg"), (1, "pos"), (2, "neg"), (2, "pos")]
    for polarity in ("pos", "neg"):
        v1 = metrics[1, polarity]
        v2 = metrics[2, polarity]
        assert v2.log_loss_before == pytest.approx(v1.log_loss_after)
        assert v2.log_loss_after < v2.log_loss_before < v2.log_loss_initial / 2

    latest_model = load_model(
        Forum(spark, labels.list_model_versions(spark, output)[-1])
    )
    predictions = {row.id: row for row in latest_model.flag(comments_df).collect()}
    assert predictions["up"].p_pos > 0.5 > predictions["up"].p_neg
    assert predictions["down"].p_neg > 0.5 > predictions["down"].p_pos


def test_model_with_full_vocabulary_learns_term_accumulated_across_batches(
    spark, tmp_path, output
):
    columns = "concat('t', id) AS term", "0d AS pos_weight", "0d AS neg_weight"
    terms_df = spark.range(MAX_TERMS + 1).selectExpr(*columns)
    full_model = model_from_tables(
        terms_df, table(spark, "model_intercepts", MODEL_INTERCEPTS)
    )
    comments_df = table(spark, "comments", [make_comment("a", "wow")])
    label_src = FileStreamSource(spark, tmp_path, "hand_labels")
    for _ in range(2):
        label_src.arrive(*[("a", "1")] * 5)
    labels.build_model_update_stream(
        label_src.stream, comments_df, full_model, output
    ).catch_up()

    v1_rows, v2_rows = (
        Forum(spark, path).table("model_terms").filter("term = 'wow'").collect()
        for path in labels.list_model_versions(spark, output)
    )
    assert (
        isinstance(full_model, JoinedModel)
        and v1_rows == []
        and v2_rows[0].pos_weight > 0
    )
