"""Queries that profile, validate and merge incremental deliveries of raw lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from threadmood.learning.model import load_model
from threadmood.operators import intake
from threadmood.plans.deliveries import (
    LatestRecordTable,
    LabelTable,
    write_parsed_lines,
)
from threadmood.plans.refresh import DailyReportRefresh, SubmissionRefresh
from threadmood.sources import schemas
from threadmood.sources.forum import Forum
from threadmood.sources.scratch import new_scratch_path
from threadmood.sources.sizes import repartition_if_small


def infer_dump_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each delivery, to validate a declared schema."""
    forum = Forum(spark, sf_dir)
    table_names = ("comment_lines", "submission_lines")
    lines_df = reduce(
        DataFrame.union,
        (forum.table(name).withColumn("source", lit(name)) for name in table_names),
    )
    return intake.profile_fields(repartition_if_small(lines_df), "source", "delivery")


def _ingest_json(
    spark: SparkSession, sf_dir: str, table: str, schema: StructType
) -> DataFrame:
    parsed_df = intake.parse_json_lines(Forum(spark, sf_dir).table(table), schema)
    ingested_df = write_parsed_lines(parsed_df, new_scratch_path(spark, "intake"))
    return ingested_df.select(
        "line_no", (col("status") == intake.OK).alias("accepted"), *schema.names
    )


def ingest_comment_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw comment lines and return one row per line, with parsed fields if accepted."""
    return _ingest_json(spark, sf_dir, "comment_lines", schemas.COMMENTS)


def ingest_submission_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw submission lines and return one row per line, with parsed fields if accepted."""
    return _ingest_json(spark, sf_dir, "submission_lines", schemas.SUBMISSIONS)


def ingest_label_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw label lines and return each line's status, with both string fields if `ok`."""
    parsed_df = intake.parse_label_lines(Forum(spark, sf_dir).table("label_lines"))
    ingested_df = write_parsed_lines(parsed_df, new_scratch_path(spark, "intake"))
    return ingested_df.select("line_no", "status", *schemas.LABELS.names)


def merge_comment_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all deliveries in order and return the latest record for each comment."""
    forum = Forum(spark, sf_dir)
    comments = LatestRecordTable(
        spark, new_scratch_path(spark, "comments"), schemas.COMMENTS
    )
    comments.start(forum.table("comments"))
    comments.apply_deliveries(forum.table("comment_lines"))
    return comments.table.read().drop("line_no")


def merge_submission_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert delivered submissions, score their comments and return rates for all submissions."""
    forum = Forum(spark, sf_dir)
    job = SubmissionRefresh(
        spark, new_scratch_path(spark, "job"), forum.comments, load_model(forum)
    )
    job.start(forum.submissions)
    job.apply(forum.table("submission_lines"), "all-deliveries")
    return job.rates_by_submission()


def merge_label_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all delivered labels and corrections in order and return the merged labels."""
    forum = Forum(spark, sf_dir)
    labels = LabelTable(spark, new_scratch_path(spark, "labels"))
    labels.start(forum.labels)
    labels.apply_deliveries(forum.table("label_lines"))
    return labels.table.read()


def refresh_daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily report initially and after each delivery of new, late or edited comments."""
    forum = Forum(spark, sf_dir)
    output_path = new_scratch_path(spark, "job")
    job = DailyReportRefresh(spark, output_path, forum.submissions, load_model(forum))
    job.start(forum.table("comments"))
    job.apply_deliveries(forum.table("comment_lines"))
    return job.history()
