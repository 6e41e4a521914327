"""Parquet, JSON-lines and CSV files. No writer here replaces a path that already exists."""

import bz2
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmood.functions import ColumnOrName
from threadmood.sources import schemas
from threadmood.sources.filesystem import FileSystem

Schema = StructType | str

# Compresses large text and term tables much better than the default codec.
ARCHIVE_CODEC = "zstd"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema if none is given."""
    return spark.read.load(path, format="parquet", schema=schema)


def write_and_read(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write `rows` as Parquet and read them back, to avoid recomputation downstream."""
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    stored_df = read_parquet(rows.sparkSession, path, rows.schema)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def read_json_lines(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read plain or compressed JSON Lines files, failing on lines that do not match the schema.

    If no schema is given, it is inferred at the cost of an extra pass over the data.
    """
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_json_lines(rows: DataFrame, path: str, compression: str = "bzip2") -> None:
    """Write JSON Lines files. The default codec, bzip2, is splittable on read."""
    if compression == "bzip2":
        write_bzip2_lines(rows.select(to_json(struct("*"))), path, "json")
    else:
        rows.write.json(path, compression=compression)


def write_bzip2_lines(lines_df: DataFrame, path: str, extension: str = "txt") -> None:
    """Write a single column of lines as standard bzip2 files, with nulls as empty lines.

    Tasks compress with Python's bzip2 library, which is over twice as fast as Hadoop's codec.
    """

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The text writer appends a NUL byte to every row, so split the stream on existing NULs.
        compressor, buffer = bz2.BZ2Compressor(), b""
        for batch in batches:
            buffer += compressor.compress(
                b"".join(batch[0].to_numpy(zero_copy_only=False))
            )
            chunk, delimiter, buffer = buffer.rpartition(b"\0")
            if delimiter:
                yield pa.record_batch({"piece": [chunk]})
        # An empty bzip2 stream adds no content and ends in the NUL byte that the last row needs.
        yield pa.record_batch(
            {"piece": [buffer + compressor.flush() + bz2.compress(b"")[:-1]]}
        )

    terminated_df = lines_df.toDF("line").select(
        concat_ws("", "line", lit("\n")).cast("binary")
    )
    chunks_df = terminated_df.toDF("line").mapInArrow(
        compress_partition, "piece binary"
    )
    writer = chunks_df.select(col("piece").cast("string")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(path, compression="none", lineSep="\0")
    fs = FileSystem(lines_df.sparkSession, path)
    for filename in fs.names(path):
        part_path = posixpath.join(path, filename)
        fs.move(part_path, f"{part_path.removesuffix('.txt')}.{extension}.bz2")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    separator: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Read all CSV files under a path or glob. Without a schema, the header defines string columns.

    Empty fields are read as null, and quoted empty fields as empty strings. Allowing line breaks
    in values makes files unsplittable, so disable `multiline` for large files that have none.
    """
    # Spark's default `nullValue`, the empty string, would also turn quoted empty fields into nulls.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        sep=separator,
        multiLine=multiline,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_labels_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read hand labels, with the two `columns` renamed to the `LABELS` schema and placed first."""
    raw_df = read_csv(spark, path, multiline=multiline)
    renamed_df = raw_df.withColumnsRenamed(dict(zip(columns, schemas.LABELS.names)))
    target_schema = StructType(
        schemas.LABELS.fields + renamed_df.drop(*schemas.LABELS.names).schema.fields
    )
    if missing_columns := set(target_schema.names) - set(renamed_df.columns):
        raise ValueError(
            f"the header of {path} has no column for {sorted(missing_columns)}"
        )
    return renamed_df.to(target_schema)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers, in a format that round-trips through `read_csv`."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def write_single_csv(
    summary_df: DataFrame,
    path: str,
    order_by: Sequence[ColumnOrName],
    column_mapping: Mapping[str, str],
) -> None:
    """Write a small aggregated result as a directory containing a single sorted CSV file."""
    sorted_df = summary_df.repartition(1).sortWithinPartitions(*order_by)
    write_csv(sorted_df.withColumnsRenamed(dict(column_mapping)), path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, sent to the JVM via Arrow to avoid Python tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
