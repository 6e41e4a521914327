"""Helpers for running NumPy transforms in Spark tasks on size-bounded Arrow batches."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmood.llm.arrays import run_starts
from threadmood.sources.filesystem import FileSystem
from threadmood.sources.scratch import new_scratch_path

TEXT_BYTES_PER_BATCH = 4 * 2**20
_ARCHIVE_NAME = "threadmood-library.zip"
_SHIP_LOCK = Lock()

Helper = TypeVar("Helper")
# A batch function takes a record batch and yields output batches, each as a sequence of columns.
BatchFunction = Callable[[pa.RecordBatch], Iterable[Sequence]]


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, unless `--py-files` already provided it."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = new_scratch_path(spark, _ARCHIVE_NAME)
        FileSystem(spark, path).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `partition_fn` to an iterator over each partition's non-empty Arrow batches."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    step_id = uuid.uuid4()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _switch_step(step_id)
        for columns in partition_fn(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: StructType | str,
    rebatch: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Regroup each partition's non-empty batches with `rebatch`, then apply `batch_fn` to each."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in rebatch(batches):
            yield from batch_fn(batch)

    return map_partitions(df, process_batches, schema)


def map_texts(
    df: DataFrame, batch_fn: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply `batch_fn` to batches with a few megabytes of `text` each. Texts are never split."""
    return map_batches(df, batch_fn, schema, by_text_size)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_by: Sequence[str],
    batch_fn: BatchFunction,
    schema: str,
) -> DataFrame:
    """Apply `batch_fn` to batches of complete groups, with each group sorted by `sort_by`.

    The keys must be numeric and non-null, and the caller must bound the group size.
    """
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *sort_by)
    return map_batches(
        sorted_df, batch_fn, schema, lambda batches: _rebatch_by_group(batches, keys)
    )


@cache
def kept(make: Callable[[str], Helper], definition: str) -> Helper:
    """Build an expensive helper and cache it in the worker until a different step runs there."""
    return make(definition)


@lru_cache(maxsize=1)
def _switch_step(step_id: uuid.UUID) -> None:
    # Spark reuses Python workers, so cached objects would otherwise accumulate across steps.
    kept.cache_clear()
    gc.collect()


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the first row in each run of equal keys."""
    return run_starts(*(batch[key].to_numpy() for key in keys))


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """Convert a string array to a list of UTF-8 byte strings."""
    return column.cast(pa.large_binary()).to_pylist()


def by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of `text` each."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            // TEXT_BYTES_PER_BATCH
        )
        for start, end in pairwise([*run_starts(slice_ids), batch.num_rows]):
            yield batch.slice(start, end - start)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_group_starts(combined, keys)[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
