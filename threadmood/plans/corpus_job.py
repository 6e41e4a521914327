"""Job that cleans the text of every record in a JSON Lines corpus."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from threadmood.functions.lines import get_json_string_field
from threadmood.operators.corpus import clean_lines
from threadmood.operators.skew import join_skewed
from threadmood.sources.files import write_and_read
from threadmood.sources.scratch import materialize
from threadmood.sources.sizes import repartition_if_small


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text as one row per `line`, with its `file` and 1-based `position`.

    Large files are read in multiple splits. Lines are numbered within each split, then offset by
    the line count of the preceding splits, so no file has to be processed by a single task.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        col("value").alias("line"),
    )
    lines = materialize(lines, "numbered-lines")
    aggregations = F.max("number").alias("last"), count("*").alias("n")
    splits = lines.groupBy("file", "split").agg(*aggregations)
    cumulative_count = F.sum("n").over(Window.partitionBy("file").orderBy("split"))
    offsets = splits.select(
        "file", "split", (cumulative_count - col("last")).alias("shift")
    )
    with_offsets = join_skewed(
        lines, materialize(offsets, "splits"), ["file", "split"], "left"
    )
    return with_offsets.select(
        "file", (col("number") + col("shift")).alias("position"), "line"
    )


def run_corpus_job(
    corpus: DataFrame, output_dir: str, field: str = "body"
) -> DataFrame:
    """Apply `clean_lines`, write the result to a new Parquet directory and read it back."""
    return write_and_read(clean_lines(repartition_if_small(corpus), field), output_dir)


def clean_corpus_files(
    spark: SparkSession, path: str, output_dir: str, field: str = "body"
) -> DataFrame:
    """Run the job on raw files, keeping the `file`, `position` and `id` of each cleaned text.

    `id` comes from the record, and is null unless the line is a JSON object with a string `id`.
    """
    corpus = read_corpus(spark, path).withColumn(
        "id", get_json_string_field("line", "id")
    )
    return run_corpus_job(corpus, output_dir, field)
