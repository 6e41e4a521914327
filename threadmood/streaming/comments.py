"""Streaming comment tables: validated records, latest versions and scored rows."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, sha2, struct, to_json, when

from threadmood.learning.model import SentimentModel
from threadmood.operators import intake
from threadmood.operators.scoring import SCORED_SCHEMA
from threadmood.plans.keyed_table import KeyedTable
from threadmood.sources import schemas
from threadmood.sources.commits import CommitLog
from threadmood.sources.scratch import materialize
from threadmood.streaming.live import (
    StreamingTable,
    create_foreach_batch_writer,
    open_keyed_table,
)
from threadmood.streaming.scoring import MicroBatchScorer

_FETCH_SCHEMA = "id string, retrieved_on bigint, score bigint, pos int, neg int"


def build_ingestion_stream(lines_df: DataFrame, folder: str) -> StreamingTable:
    """Parse incoming comment lines, storing each distinct record and each rejected line once.

    Use `intake.get_valid_records` and `intake.get_quarantined_lines` to split the output. Records
    are deduplicated on a stored SHA-256 digest, so duplicates are detected however late they arrive.
    """

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        parsed_df = intake.parse_json_lines(batch_df, schemas.COMMENTS)
        is_rejected = col("status") == intake.REJECTED
        location_columns = {
            name: when(is_rejected, col(name)) for name in ("delivery", "line_no")
        }
        normalized_df = parsed_df.withColumns(location_columns)
        return normalized_df.withColumn("digest", sha2(to_json(struct("*")), 256))

    table = open_keyed_table(
        lines_df, folder, "table", ["digest"], parse_batch(lines_df).schema.toDDL()
    )
    writer = create_foreach_batch_writer(
        lines_df,
        folder,
        lambda batch_df, tag: _insert_new_rows(table, parse_batch(batch_df), tag),
    )
    return StreamingTable(writer, lambda: table.read().drop("digest"))


def build_latest_comments_stream(
    comments_df: DataFrame, model: SentimentModel, folder: str
) -> StreamingTable:
    """Maintain the latest `retrieved_on`, `score` and flags per `id`, plus a running `n_fetches`."""
    value_columns = ["retrieved_on", "score", "pos", "neg"]
    fetches_table = open_keyed_table(
        comments_df, folder, "fetches", ["id", "retrieved_on"], _FETCH_SCHEMA
    )
    latest_table = open_keyed_table(
        comments_df, folder, "table", ["id"], f"{_FETCH_SCHEMA}, n_fetches bigint"
    )

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        _insert_new_rows(
            fetches_table, model.flag(batch_df).select("id", *value_columns), tag
        )
        new_fetches_df = fetches_table.changes(tag).withColumn("n_fetches", lit(1))
        grouped_by_id = new_fetches_df.unionByName(
            latest_table.read(keys=new_fetches_df)
        ).groupBy("id")
        latest_exprs = (
            max_by(column, "retrieved_on").alias(column) for column in value_columns
        )
        latest_table.upsert(
            grouped_by_id.agg(*latest_exprs, F.sum("n_fetches").alias("n_fetches")), tag
        )

    return StreamingTable(
        create_foreach_batch_writer(comments_df, folder, upsert_batch),
        latest_table.read,
    )


def build_scored_comments_stream(
    comments_df: DataFrame, scorer: MicroBatchScorer, folder: str
) -> StreamingTable:
    """Score incoming comments and append the same rows that `score_comments` produces."""
    spark = comments_df.sparkSession
    commit_log = CommitLog(spark, posixpath.join(folder, "table"))

    def append_batch(batch_df: DataFrame, tag: str) -> None:
        if tag not in commit_log.tags:
            data_dir = commit_log.new_data_name()
            scorer.score(batch_df).write.parquet(commit_log.path(data_dir))
            commit_log.commit(tag, {"data": data_dir})

    return StreamingTable(
        create_foreach_batch_writer(comments_df, folder, append_batch),
        lambda: spark.read.schema(SCORED_SCHEMA).parquet(*commit_log.data_paths()),
    )


def _insert_new_rows(table: KeyedTable, df: DataFrame, tag: str) -> None:
    """Insert rows with new keys. Duplicates are dropped within each partition before a shuffle."""
    if tag not in table.tags:
        distinct_df = materialize(df.distinct(), "batch-rows")
        table.upsert(
            distinct_df.join(table.read(keys=distinct_df), table.key, "left_anti"), tag
        )
