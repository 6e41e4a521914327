"""Input tables that are updated incrementally from deliveries (batches of raw lines).

Each delivery is parsed once into `BASE_DIR/intake`, where rejected lines are quarantined. Its valid
records are then upserted into `BASE_DIR/table` under the delivery's tag.
"""

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, struct
from pyspark.sql.types import StructType

from threadmood.operators import intake
from threadmood.operators.comments import get_latest_records
from threadmood.operators.ranking import top_k_per_group
from threadmood.operators.sieve import BloomFilter
from threadmood.plans.keyed_table import KeyedTable
from threadmood.sources.commits import CommitLog
from threadmood.sources.files import write_and_read
from threadmood.sources.scratch import materialize
from threadmood.sources.sizes import can_broadcast

INITIAL_TAG = "start"


def delivery_tag(delivery: int) -> str:
    return f"delivery-{delivery}"


def split_deliveries(lines: DataFrame) -> dict[int, DataFrame]:
    """Split the lines into one DataFrame per `delivery`, in ascending order."""
    deliveries = sorted(
        row.delivery for row in lines.select("delivery").distinct().collect()
    )
    return {
        delivery: lines.filter(col("delivery") == delivery) for delivery in deliveries
    }


def write_parsed_lines(parsed: DataFrame, output_dir: str) -> DataFrame:
    """Write parsed lines in one pass, partitioned into `status=ok` and `status=rejected`."""
    return write_and_read(parsed, output_dir, partition_by=["status"])


class IncrementalTable(ABC):
    """A table that is initialized from a snapshot and applies each delivery at most once."""

    def __init__(self, spark: SparkSession, base_dir: str, key: str):
        self.spark = spark
        self.table = KeyedTable(spark, posixpath.join(base_dir, "table"), [key])
        self._intake = CommitLog(spark, posixpath.join(base_dir, "intake"))

    def start(self, snapshot: DataFrame) -> None:
        """Run the initial load, unless it is already committed."""
        self.table.replace(self._first_rows(snapshot), INITIAL_TAG)

    def apply(self, lines: DataFrame, tag: str) -> None:
        """Upsert a batch of lines, unless this tag has already been applied."""
        if tag in self.table.tags:
            return
        if tag not in self._intake.tags:
            data_name = self._intake.new_data_name()
            staged = write_parsed_lines(
                self._parse(lines), self._intake.path(data_name)
            )
            self._intake.commit(
                tag, {"data": data_name, "schema": staged.schema.jsonValue()}
            )
        self.table.upsert(
            self._changes(intake.get_valid_records(self._parsed(tag))), tag
        )

    def apply_deliveries(self, lines: DataFrame) -> None:
        """Apply each delivery in order."""
        for delivery, batch in split_deliveries(lines).items():
            self.apply(batch, delivery_tag(delivery))

    def quarantine(self, tag: str) -> DataFrame:
        """Return the rejected lines of the batch with this tag."""
        return intake.get_quarantined_lines(self._parsed(tag))

    def _parsed(self, tag: str) -> DataFrame:
        commit = self._intake.record(self._intake.tags.index(tag))
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(self._intake.path(commit["data"]))

    @abstractmethod
    def _first_rows(self, snapshot: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _parse(self, lines: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _changes(self, records: DataFrame) -> DataFrame: ...


class LatestRecordTable(IncrementalTable):
    """The latest record for each comment or submission, from JSON lines with the given schema.

    Ties on `retrieved_on` go to the record delivered last. Each row also has that record's
    `from_delivery` and `line_no`, and `is_new` marks ids that were not in the initial load.
    """

    def __init__(self, spark: SparkSession, base_dir: str, schema: StructType):
        super().__init__(spark, base_dir, "id")
        self.schema = schema

    def _first_rows(self, snapshot: DataFrame) -> DataFrame:
        return _deduplicate_by_id(snapshot).select(
            *self.schema.names,
            lit(None).cast("int").alias("from_delivery"),
            lit(None).cast("long").alias("line_no"),
            lit(False).alias("is_new"),
        )

    def _parse(self, lines: DataFrame) -> DataFrame:
        return intake.parse_json_lines(lines, self.schema)

    def _changes(self, records: DataFrame) -> DataFrame:
        incoming = records.withColumnRenamed("delivery", "from_delivery")
        latest = top_k_per_group(incoming, ["id"], [_recency_key().desc()], 1)
        existing = self.table.read(keys=records).select(
            "id", _recency_key().alias("to_beat"), "is_new"
        )
        upserts = latest.join(existing, "id", "left").filter(
            isnull("to_beat") | (_recency_key() > col("to_beat"))
        )
        is_new = coalesce("is_new", lit(True)).alias("is_new")
        return upserts.select(*self.schema.names, "from_delivery", "line_no", is_new)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return the latest record for each id. Most ids are unique and can skip the shuffle."""
    if can_broadcast(df):
        return get_latest_records(df)
    duplicate_ids = df.groupBy("id").count().filter(col("count") > 1).select("id")
    bloom_filter = BloomFilter(materialize(duplicate_ids, "repeated-ids"))
    return bloom_filter.stopped(df).unionByName(
        get_latest_records(bloom_filter.passed(df))
    )


def _recency_key() -> Column:
    """Build a struct that orders records by recency, compared field by field with nulls first."""
    return struct("retrieved_on", "from_delivery", "line_no")


class LabelTable(IncrementalTable):
    """Manual labels, where the last label delivered for a comment replaces all earlier ones.

    `outcome` is `kept` for a label from the initial load, `replaced` for one that overwrote initial
    labels, and `added` for one whose comment had no initial label.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir, "input_id")

    def _first_rows(self, snapshot: DataFrame) -> DataFrame:
        return snapshot.select("input_id", "label_text", lit("kept").alias("outcome"))

    def _parse(self, lines: DataFrame) -> DataFrame:
        return intake.parse_label_lines(lines)

    def _changes(self, records: DataFrame) -> DataFrame:
        labels = records.filter(col("input_id").isNotNull())
        latest = top_k_per_group(
            labels, ["input_id"], [desc("delivery"), desc("line_no")], 1
        )
        initially_labelled = self.table.read(keys=labels).filter(
            col("outcome") != "added"
        )
        replaced_ids = (
            initially_labelled.select("input_id")
            .distinct()
            .withColumn("outcome", lit("replaced"))
        )
        with_outcome = latest.join(replaced_ids, "input_id", "left")
        return with_outcome.select("input_id", "label_text", "outcome").fillna(
            {"outcome": "added"}
        )
