"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from threadmood.sources.files import write_and_read
from threadmood.sources.filesystem import FileSystem


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadmood-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path under `spark.checkpoint.dir` that lasts as long as the application."""
    root = _get_scratch_root(spark)
    temp_dir = FileSystem(spark, root).make_temporary_folder(root, "threadmood")
    return posixpath.join(temp_dir, name)


def materialize(
    rows: DataFrame, name: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read them back, truncating their lineage.

    Unlike a checkpoint, the table supports column pruning and gives the planner size statistics.
    """
    return write_and_read(
        rows, new_scratch_path(rows.sparkSession, name), compression=compression
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
