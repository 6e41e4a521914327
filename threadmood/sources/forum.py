"""Access to a forum's tables, each stored as a file or directory named `NAME.parquet`."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from threadmood.sources import schemas
from threadmood.sources.files import read_parquet
from threadmood.sources.sizes import repartition_if_small

TABLE_SCHEMAS = {
    "comments": schemas.COMMENTS,
    "submissions": schemas.SUBMISSIONS,
    "hand_labels": schemas.LABELS,
    "comment_lines": schemas.LINES,
    "submission_lines": schemas.LINES,
    "label_lines": schemas.LINES,
    "model_terms": schemas.MODEL_TERMS,
    "model_intercepts": schemas.MODEL_INTERCEPTS,
    "us_states": schemas.STATES,
}


class Forum:
    """Reader for the `TABLE_SCHEMAS` tables under `folder`. Unused tables need not exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table_name: str) -> str:
        return posixpath.join(self.folder, f"{table_name}.parquet")

    def table(self, table_name: str) -> DataFrame:
        return read_parquet(
            self.spark, self.path(table_name), TABLE_SCHEMAS[table_name]
        )

    @property
    def comments(self) -> DataFrame:
        """One row per comment fetch, repartitioned if needed to parallelize text processing."""
        return repartition_if_small(self.table("comments"))

    @property
    def submissions(self) -> DataFrame:
        """One row per submission fetch."""
        return self.table("submissions")

    @property
    def labels(self) -> DataFrame:
        """One row per human rating of a comment."""
        return self.table("hand_labels")

    @property
    def states(self) -> DataFrame:
        """The state names that author flairs are matched against."""
        return self.table("us_states")
