"""End-to-end tests from raw files to reports, including failure recovery and the CLI."""

import bz2
import csv
import json
import shutil

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.forums import generate_edge_case_tables
from tests.plans import get_latest_plans
from tests.stops import stopped_at
from threadmood import cli
from threadmood.functions.polarity import Cutoffs
from threadmood.operators.reports import REPORTS, read_all_reports
from threadmood.operators.scoring import SCORED_COLUMNS
from threadmood.plans.corpus_job import read_corpus
from threadmood.plans.sentiment_job import (
    Dumps,
    JobSettings,
    SentimentJob,
    get_ingested_path,
    read_quarantined_lines,
    run_sentiment_job,
    score_dumps,
    trained_model,
)
from threadmood.plans.stages import BUILT, REUSED, Run, get_current_path, get_stage_log
from threadmood.queries.inputs_sql import SCORABLE_COMMENTS
from threadmood.queries.reports_sql import ALL_REPORTS
from threadmood.sources.forum import TABLE_SCHEMAS, Forum

REPORT_NAMES = [report.name for report in REPORTS]
DUMP_NAMES = ("comments", "submissions")
# Deliberately invalid lines that ingestion should reject.
MALFORMED_LINES = ["", '{"id": "cut', '{"id":"x","score":"high"}']


def get_built_stages(run):
    return {name for name, action in run.actions.items() if action == BUILT}


@pytest.fixture(scope="module")
def dumps(tmp_path_factory):
    dump_dir = tmp_path_factory.mktemp("dumps")
    tables = generate_edge_case_tables()
    for name in ("comments", "submissions"):
        with bz2.open(dump_dir / f"{name}.json.bz2", "wt") as file:
            file.writelines(json.dumps(record) + "\n" for record in tables[name])
            file.writelines(line + "\n" for line in MALFORMED_LINES)
    with open(dump_dir / "labels.csv", "w", newline="") as file:
        csv.writer(file).writerows([("comment", "mood"), *tables["hand_labels"]])
    names = ("comments.json.bz2", "submissions.json.bz2", "labels.csv")
    return Dumps(
        *(str(dump_dir / name) for name in names), label_columns=("comment", "mood")
    )


@pytest.fixture(scope="module")
def finished(spark, dumps, tmp_path_factory):
    """Return the third run of a job, after injected failures in training and in reporting."""
    job_dir = str(tmp_path_factory.mktemp("job"))
    serial_settings = JobSettings(concurrent_stages=1)
    for stage in ("neg_model", "state_data"):
        with stopped_at(stage):
            run_sentiment_job(spark, dumps, job_dir, serial_settings)
    return run_sentiment_job(spark, dumps, job_dir)


def test_each_stage_completes_once_despite_failures(spark, finished):
    assert {
        name: get_stage_log(spark, finished.folder, name).tags[0]
        for name in finished.paths
    } == {
        **dict.fromkeys(
            ["comments", "submissions", "labels", "vocabulary", "pos_model"], "run-1"
        ),
        **dict.fromkeys(["neg_model", "scored", *REPORT_NAMES[:2]], "run-2"),
        **dict.fromkeys(REPORT_NAMES[2:], "run-3"),
    }
    assert get_built_stages(finished) == {*REPORT_NAMES[2:]}


def test_no_rows_are_lost_or_duplicated(spark, finished, odd_forum):
    for name in ("comments", "submissions"):
        ingested_df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            get_ingested_path(finished.paths[name])
        )
        assert_same_rows(
            ingested_df.collect(), Forum(spark, odd_forum).table(name).collect()
        )
        quarantined_df = (
            read_quarantined_lines(spark, finished.folder, name).dropna().select("line")
        )
        assert_same_rows(quarantined_df.collect(), zip(MALFORMED_LINES))
    scored_df = spark.read.parquet(finished.paths["scored"])
    assert tuple(scored_df.columns) == SCORED_COLUMNS
    assert_same_rows(
        scored_df.drop("ngrams", "pos", "neg").collect(),
        connect(odd_forum).sql(SCORABLE_COMMENTS).fetchall(),
    )


def test_rerun_rebuilds_only_stale_stages(spark, dumps, finished, capsys):
    input_args = ["--comments", dumps.comments, "--submissions", dumps.submissions]
    label_args = ["--labels", dumps.labels, "--label-columns", *dumps.label_columns]
    cli.main(["run", *input_args, *label_args, "--output", finished.folder])
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == [
        REUSED
    ] * 14

    new_settings = JobSettings(Cutoffs(0.5, 0.5), share=0.5)
    rerun = run_sentiment_job(spark, dumps, finished.folder, new_settings)
    assert get_built_stages(rerun) == {"scored", *REPORT_NAMES}
    sampled_count, full_count = (
        spark.read.parquet(run.paths["scored"]).count() for run in (rerun, finished)
    )
    assert 0.3 < sampled_count / full_count < 0.7


def test_exported_model_produces_same_reports(spark, finished, tmp_path):
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "job")
    table_args = [
        f"--{name}={get_ingested_path(finished.paths[name])}" for name in DUMP_NAMES
    ]
    cli.main(["export", "--job", finished.folder, "--output", model_dir])
    cli.main(["score", *table_args, "--model", model_dir, "--output", output_dir])

    paths = {name: get_current_path(spark, output_dir, name) for name in REPORT_NAMES}
    assert_same_rows(
        *(read_all_reports(spark, p).collect() for p in (paths, finished.paths))
    )


def test_score_dumps_uses_saved_model_without_training(
    spark, dumps, odd_forum, tmp_path
):
    input_args = ["--comments", dumps.comments, "--submissions", dumps.submissions]
    cli.main(
        ["score-dumps", *input_args, "--model", odd_forum, "--output", str(tmp_path)]
    )
    rerun = score_dumps(spark, dumps, odd_forum, str(tmp_path))

    assert rerun.actions == dict.fromkeys(
        [*DUMP_NAMES, "scored", *REPORT_NAMES], REUSED
    )
    assert_matches_sql(read_all_reports(spark, rerun.paths), ALL_REPORTS, odd_forum)


def test_dumps_are_ingested_without_sorting(spark, dumps, tmp_path):
    with Run(spark, str(tmp_path)) as run:
        SentimentJob(run).ingest(Dumps(dumps.comments, dumps.submissions))

    plans = [plan for plan in get_latest_plans(spark, 2) if "WriteFiles" in plan]
    assert len(plans) == 2 and not any("Sort" in plan for plan in plans)


def test_rejects_classifiers_trained_on_older_vocabulary(
    spark, dumps, finished, tmp_path
):
    job_dir = shutil.copytree(finished.folder, str(tmp_path / "job"))
    with stopped_at("vocabulary", committed=True):
        run_sentiment_job(spark, dumps, job_dir, JobSettings(max_terms=5))
    with pytest.raises(ValueError, match="earlier vocabulary"):
        trained_model(spark, job_dir)


def test_cli_cleans_corpus(spark, tmp_path):
    # The second line is deliberately malformed.
    (tmp_path / "corpus.json").write_text(
        '{"id": "a", "text": "Hi there!"}\n{"text": "cut\n'
    )
    path_args = [
        "--corpus",
        str(tmp_path / "corpus.json"),
        "--output",
        str(tmp_path / "clean"),
    ]
    cli.main(["clean", *path_args, "--field", "text"])
    file_uri = f"file:{tmp_path}/corpus.json"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clean")).collect(),
        [
            (file_uri, 1, "a", "hi there !", "hi there", "hi_there", ""),
            (file_uri, 2, *[None] * 5),
        ],
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 0)
    lines_by_file = {
        name: ["x" * (n % 7) for n in range(size)]
        for name, size in [("a", 900), ("b", 9)]
    }
    for name, texts in lines_by_file.items():
        (tmp_path / name).write_text("".join(f"{text}\n" for text in texts))
    assert_same_rows(
        (
            (file[-1], *line)
            for file, *line in read_corpus(spark, str(tmp_path)).collect()
        ),
        (
            (name, *line)
            for name, texts in lines_by_file.items()
            for line in enumerate(texts, 1)
        ),
    )


def test_cli_lists_and_runs_queries(spark, odd_forum, tmp_path, capsys):
    cli.main(["list"])
    assert "label_agreement" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "label_agreement",
            "--tables",
            odd_forum,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
