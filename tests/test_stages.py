"""Tests for stage reuse and keyed table upserts."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.plans import count_broadcast_rows, count_shuffled_rows
from threadmood.plans.keyed_table import KeyedTable
from threadmood.plans.stages import BUILT, REUSED, Run, get_current_path, get_stage_log
from threadmood.sources.files import create_small_dataframe, write_and_read
from threadmood.sources.sizes import estimate_size_bytes


class TwoStageJob:
    """Test job that copies a file, then writes the copy's content repeated `times` times."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder / "job")
        self.source = folder / "source.txt"
        self.source.write_text("a")

    def run(self, times=1, fail=False):
        def write_output(path, content):
            Path(path).mkdir(parents=True)
            Path(path, "out").write_text(content)

        def build_repeat_stage(path):
            write_output(path, Path(copy_stage.path, "out").read_text() * times)
            if fail:
                raise RuntimeError("stopped")

        with Run(self.spark, self.folder) as run:
            source = run.source("text", str(self.source))
            copy_stage = run.stage(
                "copy",
                lambda path: write_output(path, self.source.read_text()),
                [source],
            )
            run.stage("repeat", build_repeat_stage, [copy_stage], {"times": times})
        return list(run.actions.values())

    def result(self):
        return Path(
            get_current_path(self.spark, self.folder, "repeat"), "out"
        ).read_text()


@pytest.fixture
def job(spark, tmp_path):
    job = TwoStageJob(spark, tmp_path)
    assert job.run() == [BUILT, BUILT]
    return job


def test_parameter_change_rebuilds_only_dependent_stages(job):
    assert job.run() == [REUSED, REUSED]
    assert (job.run(times=2), job.result()) == ([REUSED, BUILT], "aa")
    assert job.run(times=2) == [REUSED, REUSED]


def test_input_change_rebuilds_all_downstream_stages(job):
    job.source.write_text("bc")
    assert (job.run(), job.result()) == ([BUILT, BUILT], "bc")


def test_stages_are_reused_after_input_is_deleted(job):
    job.source.unlink()
    assert job.run() == [REUSED, REUSED]


def test_uncommitted_stage_output_is_never_read(spark, job):
    with pytest.raises(RuntimeError):
        job.run(times=3, fail=True)
    assert job.result() == "a"
    assert get_stage_log(spark, job.folder, "runs").record() == {
        "stages": {"copy": REUSED},
        "error": "RuntimeError('stopped')",
    }
    assert (job.run(times=3), job.result()) == ([REUSED, BUILT], "aaa")
    assert get_stage_log(spark, job.folder, "repeat").tags == ["run-1", "run-3"]


def test_corrupt_commit_fails_run_without_rebuilding(spark, job):
    # Simulate a truncated commit record.
    Path(job.folder, "copy/_commits/000000002-run-9.json").write_text('{"data": "v0')
    with pytest.raises(ValueError):
        job.run()
    assert len(list(Path(job.folder, "copy").glob("v*"))) == 1


def rows(spark, *values):
    return create_small_dataframe(spark, values, "key string, value int")


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(
        rows(spark, ("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)), "start"
    )
    table.upsert(
        rows(spark, ("b", 5), ("b", 6), (None, 7)), "one", remove=rows(spark, ("c", 0))
    )
    table.upsert(rows(spark, ("b", 8), ("c", 9)), "two", remove=rows(spark, ("b", 0)))
    table.upsert(rows(spark, ("a", 0)), "one")

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    unchanged = [("a", 1), ("a", 1), (None, 7)]
    assert reopened.tags == ["start", "one", "two"]
    assert_same_rows(reopened.read().collect(), [*unchanged, ("b", 8), ("c", 9)])
    assert_same_rows(
        reopened.read(before="two").collect(), [*unchanged, ("b", 5), ("b", 6)]
    )
    assert_same_rows(reopened.changes("two").collect(), [("b", 8), ("c", 9)])
    keys_df = rows(spark, ("b", 0), ("b", 0), (None, 0), ("absent", 0))
    assert_same_rows(reopened.read(keys=keys_df).collect(), [("b", 8), (None, 7)])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        KeyedTable(spark, str(tmp_path), ["key"]) for _ in range(2)
    )
    first_writer.upsert(rows(spark, ("a", 1)), "one")
    with pytest.raises(RuntimeError, match="another writer"):
        second_writer.upsert(rows(spark, ("a", 2)), "two")


def test_parts_are_compacted_when_max_parts_is_exceeded(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2)
    for n in range(4):
        table.upsert(rows(spark, ("last", n), (str(n), n)), f"change-{n}")

    assert_same_rows(
        table.read().collect(), [("last", 3), *((str(n), n) for n in range(4))]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def make_key_value_df(spark, count):
    return spark.range(count).selectExpr("string(id) AS key", "int(id) AS value")


def test_key_lookup_prunes_buckets(spark, tmp_path, monkeypatch, no_broadcast):
    monkeypatch.setattr("threadmood.plans.keyed_table.BUCKET_BYTES", 20_000)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, 20_000), "start")
    table.upsert(rows(spark, ("7", -1), (None, -2)), "one")

    matched_df = table.read(keys=rows(spark, ("7", 0), ("8", 0), (None, 0)))
    assert_same_rows(matched_df.collect(), [("7", -1), ("8", 8), (None, -2)])
    bucket_counts = [
        sum("bucket=" in file for file in df.inputFiles())
        for df in (matched_df, table.read())
    ]
    assert bucket_counts[0] <= 3 < bucket_counts[1]
    assert table.read().count() == 20_001 and table.read(keys=rows(spark)).count() == 0


def test_small_upserts_are_compacted_without_rewriting_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=3)
    table.replace(make_key_value_df(spark, 20_000), "start")
    initial_files = set(table.read().inputFiles())
    for n in range(4):
        table.upsert(
            rows(spark, ("new", n)), f"change-{n}", remove=rows(spark, (str(n), 0))
        )

    assert initial_files < set(table.read().inputFiles())
    assert_same_rows(table.read().filter("value < 5").collect(), [("new", 3), ("4", 4)])


def test_table_with_only_large_upserts_is_written_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("threadmood.plans.keyed_table.BUCKET_BYTES", 20_000)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, 20_000), "start")
    table.upsert(make_key_value_df(spark, 500), "one")
    assert spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count() == 20_500


def test_amended_rows_are_current_and_shuffled_once(spark, tmp_path, no_broadcast):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(
        make_key_value_df(spark, 1_000).selectExpr("*", "'first' AS text"), "start"
    )
    updates_df = rows(spark, ("1", 0), (None, 0)).selectExpr("*", "'edited' AS text")
    table.upsert(updates_df, "one", remove=rows(spark, ("2", 0)))

    amended_df = table.amended(
        rows(spark, ("0", 5), ("1", 6), ("2", 7), (None, 8), ("absent", 9))
    )
    assert count_shuffled_rows(amended_df, "text") < 50
    expected = [("0", 5, "first"), ("1", 6, "edited"), (None, 8, "edited")]
    assert_same_rows(amended_df.collect(), expected)


def test_key_lookup_broadcasts_far_fewer_rows_than_keys(spark, tmp_path, no_broadcast):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, 20_000), "start")
    matched_df = table.read(keys=make_key_value_df(spark, 8_000))
    assert count_broadcast_rows(matched_df) <= 1_000
    assert matched_df.count() == 8_000


def test_keys_that_are_small_only_on_disk_are_not_broadcast(spark, tmp_path, configure):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"])
    table.replace(make_key_value_df(spark, 20_000), "start")
    keys_df = write_and_read(make_key_value_df(spark, 8_000), str(tmp_path / "keys"))
    configure("spark.sql.autoBroadcastJoinThreshold", 2 * estimate_size_bytes(keys_df))

    matched_df = table.read(keys=keys_df)
    assert count_broadcast_rows(matched_df) <= 1_000
    assert matched_df.count() == 8_000


def test_read_does_not_shuffle_unchanged_rows(spark, tmp_path, no_broadcast):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, 1_000), "start")
    table.upsert(
        rows(spark, ("0", -1), (None, -2)), "one", remove=rows(spark, ("1", 0))
    )

    assert count_shuffled_rows(table.read(), "value") < 50
    expected = [("0", -1), (None, -2), *((str(n), n) for n in range(2, 1_000))]
    assert_same_rows(table.read().collect(), expected)
