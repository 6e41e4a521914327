"""Tests for reports and chart metrics against hand-computed values on a small dataset."""

import datetime
import math
from dataclasses import replace
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.forums import (
    SECONDS_PER_DAY,
    INVALID_DAY_EPOCH,
    NEW_YEAR_EPOCH,
    make_comment,
    make_submission,
    write_forum_tables,
)
from threadmood.operators import charts, reports
from threadmood.plans.report_job import run_reports
from threadmood.plans.stages import get_current_path, get_stage_log
from threadmood.sources.files import create_small_dataframe
from threadmood.sources.forum import Forum

JAN_1 = datetime.date(2018, 1, 1)
JAN_2 = datetime.date(2018, 1, 2)


@pytest.fixture(scope="module")
def forum(spark, tmp_path_factory):
    def make_row(id, body, link_id, created_utc=NEW_YEAR_EPOCH, flair="Texas", score=1):
        return make_comment(
            id,
            body,
            link_id=link_id,
            created_utc=created_utc,
            author_flair_text=flair,
            score=score,
        )

    comments = [
        make_row("positive", "good plan", "t3_s1", score=3),
        make_row(
            "negative",
            "bad plan",
            "t3_s1",
            NEW_YEAR_EPOCH + SECONDS_PER_DAY - 1,
            score=-1,
        ),
        make_row(
            "both",
            "good and bad",
            "t3_s2",
            NEW_YEAR_EPOCH + SECONDS_PER_DAY,
            "District of Columbia",
            3,
        ),
        make_row(
            "neither", "no idea", "t3_s3", NEW_YEAR_EPOCH + SECONDS_PER_DAY + 1, None, 0
        ),
        make_row("false day", "so bad", "t3_s2", INVALID_DAY_EPOCH, "texas", 0),
        make_row("sarcastic", "good /s", "t3_s1"),
        make_row("linking", "good a.com/story", "t3_s1"),
        make_row("quoting", "&gt; good", "t3_s1"),
        make_row("no body", None, "t3_s1"),
        make_row("orphan", "good", "t3_zz"),
    ]
    submission_rows = [
        ("s1", "Alpha", 10),
        ("s2", "Beta", 5),
        ("s3", "Alpha", 5),
        ("s4", "Gamma", 1),
    ]
    submissions = [
        make_submission(id, title, score=score) for id, title, score in submission_rows
    ]
    tables_dir = tmp_path_factory.mktemp("forum")
    return Forum(
        spark,
        write_forum_tables(tables_dir, comments=comments, submissions=submissions),
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("reports"))


@pytest.fixture(scope="module")
def stored(forum, output):
    report_dfs = run_reports(forum, reports.REPORTS, output)
    return {report.name: df for report, df in zip(reports.REPORTS, report_dfs)}


EXPECTED = {
    "percentage_value": [(5, 2, 3, 0.4, 0.6)],
    "time_data": [
        (JAN_1, 0.5, 0.5),
        (JAN_2, 0.5, 0.5),
        (charts.EXCLUDED_DATES[0], 0.0, 1.0),
    ],
    "state_data": [("District of Columbia", 1.0, 1.0), ("Texas", 0.5, 0.5)],
    "submission_score": [(5, 1 / 3, 2 / 3), (10, 0.5, 0.5)],
    "comment_score": [(-1, 0.0, 1.0), (0, 0.0, 0.5), (3, 1.0, 0.5)],
    "top_positive": [("Beta", 0.5), ("Alpha", 1 / 3)],
    "top_negative": [("Beta", 1.0), ("Alpha", 1 / 3)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(stored, name):
    assert_same_rows(stored[name].collect(), EXPECTED[name])


def test_report_is_written_as_single_sorted_csv_with_header(spark, stored, output):
    def read_csv_lines(name):
        (file,) = Path(get_current_path(spark, output, name)).glob("*.csv")
        return file.read_text().splitlines()

    assert read_csv_lines("time_data")[:2] == [
        "date,Positive,Negative",
        "2018-01-01,0.5,0.5",
    ]
    assert read_csv_lines("top_negative")[:2] == ["title,Percentage", "Beta,1.0"]


def test_rerun_reuses_stored_report_and_preserves_schema(spark, forum, stored, output):
    (rerun_df,) = run_reports(forum, [reports.BY_DAY], output)
    assert rerun_df.dtypes == [
        ("date", "date"),
        ("positive", "double"),
        ("negative", "double"),
    ]
    assert rerun_df.inputFiles() == stored["time_data"].inputFiles()
    assert len(get_stage_log(spark, output, "time_data").tags) == 1


def test_top_titles_break_ties_by_code_point_with_nulls_last(spark):
    rows = [(title, 2, 2, 0) for title in (None, "😂", "ｚ", "a", "Z", "")] + [
        ("!", 1, 1, 0)
    ]
    counts_df = create_small_dataframe(
        spark, rows, "title string, n_comments long, n_pos long, n_neg long"
    )
    top_df = replace(reports.TOP_POSITIVE, size=5, min_comments=2).from_tallies(
        counts_df
    )
    assert [row.title for row in top_df.collect()] == ["", "Z", "a", "ｚ", "😂"]


def test_time_series_excludes_invalid_date(stored):
    names = ("time_data", "submission_score", "comment_score")
    points = charts.build_chart_points(*(stored[name] for name in names)).collect()
    assert {row.x for row in points if row.chart == "date"} == {
        "2018-01-01",
        "2018-01-02",
    }
    assert len(points) == 2 * (2 + 2 + 3)


def test_map_intensity_is_null_below_range_and_negative_above(spark):
    rows = [("Ohio", 0.1, 0.9), ("Utah", 0.4, 0.925), ("Puerto Rico", 0.0, 1.0)]
    report_df = create_small_dataframe(
        spark, rows, "state string, positive double, negative double"
    )
    assert_same_rows(
        charts.compute_state_map_metrics(report_df).collect(),
        [
            ("Ohio", 0.1, 0.9, 0.8, 0.0, 1.0, 1.0),
            ("Utah", 0.4, 0.925, 0.525, 1 - math.sqrt(4), 0.5, None),
        ],
    )
