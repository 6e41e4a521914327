"""Attach a per-partition value (a `reply`) to a DataFrame without shuffling its rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_repeat, col, concat, explode, lit


class PinnedPartitions:
    """A DataFrame with fixed partitioning, so that repeated reads of `rows` are consistent.

    Replies are zipped with the rows because a join would shuffle them. The zip uses the Java API,
    because zipping Python RDDs starts several extra worker processes per task.
    """

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._encoders = self._spark._jvm.org.apache.spark.sql.Encoders
        self._rdd, self._encoder = self._to_java(rows)
        self.rows = self._from_java(self._rdd, self._encoder)

    def with_replies(self, replies: DataFrame) -> DataFrame:
        """Add a `reply` column that is null except in the first row of each partition.

        `replies` must have one row per non-empty `partition`, with its `size` and `reply`.
        """
        padding = array_repeat(lit(None), (col("size") - 1).cast("int"))
        copartitioned = replies.repartitionById(
            self._rdd.getNumPartitions(), "partition"
        )
        padded = copartitioned.select(
            explode(concat(array("reply"), padding)).alias("reply")
        )
        rdd, encoder = self._to_java(padded)
        zipped = self._from_java(
            self._rdd.zip(rdd), self._encoders.tuple(self._encoder, encoder)
        )
        return zipped.select("_1.*", "_2.*")

    def _to_java(self, rows: DataFrame) -> tuple:
        return rows._jdf.toDF().javaRDD(), self._encoders.row(rows._jdf.schema())

    def _from_java(self, rdd: object, encoder: object) -> DataFrame:
        dataset = self._spark._jsparkSession.createDataset(rdd.rdd(), encoder)
        return DataFrame(dataset.toDF(), self._spark)
