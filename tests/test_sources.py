"""Tests for file I/O, scratch storage and session configuration."""

import bz2
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows
from tests.forums import make_comment, table
from threadmood.queries.reports import rate_overall
from threadmood.session import (
    DEFAULT_SPARK_CONF,
    map_concurrently,
    preferring,
    configure_session,
)
from threadmood.sources import files, schemas
from threadmood.sources.filesystem import FileSystem
from threadmood.sources.scratch import materialize, new_scratch_path
from threadmood.sources.sizes import repartition_if_small

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "007",
    " a ",
    '"',
    '""',
    '\\"x\\',
    ",",
    "#😂",
]
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb", "\r"]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(value, value) for value in EDGE_CASE_STRINGS]
    files.write_csv(
        table(spark, "hand_labels", rows).repartition(3), str(tmp_path / "labels")
    )
    assert_same_rows(files.read_csv(spark, f"{tmp_path}/labels/*.csv").collect(), rows)


def test_bzip2_json_lines_round_trip_preserves_values(spark, tmp_path):
    comments = table(
        spark,
        "comments",
        [make_comment("1e3", body) for body in EDGE_CASE_STRINGS] + [{}],
    )
    files.write_json_lines(comments, str(tmp_path / "dump"))

    assert list((tmp_path / "dump").glob("*.json.bz2"))
    loaded_df = files.read_json_lines(spark, str(tmp_path / "dump"), schemas.COMMENTS)
    assert_same_rows(loaded_df.collect(), comments.collect())


@pytest.mark.parametrize("count", [0, 1, 30_000])
def test_bzip2_output_is_splittable_and_readable_outside_spark(
    spark, tmp_path, configure, count
):
    configure("spark.sql.files.maxPartitionBytes", 300_000)
    configure("spark.sql.files.maxRecordsPerFile", 1)
    lines_df = spark.range(count, numPartitions=2).selectExpr(
        "sha2(string(id), 512) || 'é'"
    )
    files.write_bzip2_lines(lines_df, str(tmp_path / "dump"))

    expected = sorted(line for (line,) in lines_df.collect())
    content = b"".join(
        bz2.decompress(path.read_bytes()) for path in tmp_path.glob("dump/*.bz2")
    )
    assert sorted(content.decode().splitlines()) == expected
    assert (
        sorted(line for (line,) in spark.read.text(str(tmp_path / "dump")).collect())
        == expected
    )


def test_label_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_bytes(b"rater,mood,Comment\r\nann,-1,0042\r\n")

    labels = files.read_labels_csv(spark, str(path), ("Comment", "mood"))
    assert labels.first().asDict() == {
        "input_id": "0042",
        "label_text": "-1",
        "rater": "ann",
    }
    with pytest.raises(ValueError, match="label_text"):
        files.read_labels_csv(spark, str(path), ("Comment", "verdict"))


def test_labels_csv_is_splittable_when_multiline_is_disabled(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    path = tmp_path / "labels.csv"
    path.write_text(
        "input_id,label_text\n" + "".join(f"c{n},1\n" for n in range(5_000))
    )

    multiline_df, split_df = (
        files.read_labels_csv(spark, str(path), schemas.LABELS.names, multiline)
        for multiline in (True, False)
    )
    assert multiline_df.rdd.getNumPartitions() == 1 < split_df.rdd.getNumPartitions()
    assert_same_rows(split_df.collect(), multiline_df.collect())


def test_writers_do_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    for write in (files.write_and_read, files.write_csv, files.write_json_lines):
        with pytest.raises(AnalysisException, match="already exists"):
            write(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).write_text(
            str(tmp_path / "precious.txt"), "lose"
        )
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    assert materialized_df.count() == 5
    assert all(
        urlparse(f).path.startswith(urlparse(root).path)
        for f in materialized_df.inputFiles()
    )
    assert new_scratch_path(spark, "numbers") != new_scratch_path(spark, "numbers")


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "numbers")


def test_only_small_tables_are_repartitioned(spark):
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(10**12)
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large_df) is large_df


def test_configure_session_preserves_user_settings(spark, configure):
    conf_key = "spark.sql.icu.caseMappings.enabled"
    assert spark.conf.get(conf_key) == DEFAULT_SPARK_CONF[conf_key] == "false"
    configure(conf_key, "true")
    assert configure_session(spark).conf.get(conf_key) == "true"


def test_forums_and_jobs_do_not_modify_session_conf(spark, odd_forum):
    session = spark.newSession()
    original_conf = session.conf.getAll
    rate_overall(session, odd_forum).collect()
    assert session.conf.getAll == original_conf


def test_preferred_settings_are_scoped_to_context_manager(spark):
    with preferring(spark, {"made.up": "1", "spark.sql.shuffle.partitions": "99"}):
        assert spark.conf.get("made.up") == "1"
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
    assert spark.conf.get("made.up", None) is None


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
