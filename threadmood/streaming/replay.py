"""Read directories as streams and backfill streaming jobs by replaying stored tables."""

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from threadmood.sources.files import Schema, write_and_read
from threadmood.sources.filesystem import FileSystem
from threadmood.sources.scratch import new_scratch_path
from threadmood.streaming.live import StreamingTable

_MAX_FILES_PER_CORE = 4


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory or glob, at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


class TableReplay:
    """Replays all rows of a DataFrame unchanged through `stream`, one hash partition at a time."""

    def __init__(self, df: DataFrame, num_partitions: int = 4):
        spark = df.sparkSession
        base_dir = new_scratch_path(spark, "replay")
        self.portions = num_partitions
        self._files = FileSystem(spark, base_dir)
        self._waiting, self._inbox = (
            posixpath.join(base_dir, name) for name in ("waiting", "inbox")
        )
        partition_col = pmod(
            F.hash(spark_partition_id(), *df.columns), lit(num_partitions)
        )
        staged_df = write_and_read(
            df.withColumn("portion", partition_col), self._waiting, ["portion"]
        )
        files_per_batch = min(
            max(1, math.ceil(len(staged_df.inputFiles()) / num_partitions)),
            _MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        self._files.make_folder(self._inbox)
        self.stream = read_parquet_stream(
            spark, f"{self._inbox}/*", df.schema, files_per_batch
        )

    def release(self, count: int) -> None:
        """Move the next `count` staged partitions into the stream's input directory."""
        for name in self._files.names(self._waiting)[:count]:
            target_path = posixpath.join(self._inbox, name.replace("=", "-"))
            self._files.move(posixpath.join(self._waiting, name), target_path)


def run_backfill(
    streaming_table: StreamingTable, *replays: TableReplay, num_runs: int = 2
) -> DataFrame:
    """Consume all replays and return the resulting table, restarting the query between runs."""
    for _ in range(num_runs):
        for replay in replays:
            replay.release(math.ceil(replay.portions / num_runs))
        streaming_table.catch_up()
    return streaming_table.read()
