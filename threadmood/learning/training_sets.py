"""Labelled examples stored as binary term vectors, along with their vocabulary."""

import posixpath
from functools import cached_property, reduce

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size, unwrap_udt
from pyspark.sql.types import StructType

from threadmood.functions.polarity import POLARITIES
from threadmood.learning.vocabulary import (
    MAX_TERMS,
    RANKED_TERMS_SCHEMA,
    Vocabulary,
    rank_terms,
    batched_term_bag,
)
from threadmood.operators.labels import TARGET_COLUMNS
from threadmood.session import map_concurrently
from threadmood.sources.files import read_parquet
from threadmood.sources.scratch import materialize

_EXAMPLE_SCHEMA = (
    StructType()
    .add("id", "string")
    .add("label", "integer")
    .add("features", VectorUDT())
)


class TrainingSets:
    """A directory with a `vocabulary` table and an (`id`, `label`, `features`) table per polarity."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def build(
        cls, examples: DataFrame, folder: str, max_terms: int = MAX_TERMS
    ) -> "TrainingSets":
        """Fit the vocabulary on all labelled `examples` and write it along with both datasets."""
        datasets = cls(examples.sparkSession, folder)
        ngrams = batched_term_bag("body").alias("ngrams")
        bags = materialize(
            examples.select("id", *TARGET_COLUMNS.values(), ngrams), "bags"
        )
        rank_terms(bags, max_terms).write.parquet(datasets._path("vocabulary"))
        vectors = materialize(
            datasets.vocabulary.vectorize(bags).drop("ngrams"), "vectors"
        )

        def write_dataset(polarity: str) -> None:
            label = col(TARGET_COLUMNS[polarity]).alias("label")
            vectors.select("id", label, "features").write.parquet(
                datasets._path(polarity)
            )

        map_concurrently(datasets.spark, write_dataset, POLARITIES)
        return datasets

    def _path(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    @property
    def ranked_terms(self) -> DataFrame:
        return read_parquet(self.spark, self._path("vocabulary"), RANKED_TERMS_SCHEMA)

    @cached_property
    def n_terms(self) -> int:
        return self.ranked_terms.count()

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.from_table(self.ranked_terms)

    def examples(self, polarity: str) -> DataFrame:
        """Read the dataset for one polarity and add a `polarity` column."""
        df = read_parquet(self.spark, self._path(polarity), _EXAMPLE_SCHEMA)
        return df.withColumn("polarity", lit(polarity))

    def describe(self) -> DataFrame:
        """Return both datasets, with each vector expanded into its size and non-zero indices."""
        combined_df = reduce(DataFrame.union, map(self.examples, POLARITIES))
        vector = unwrap_udt("features")
        return combined_df.select(
            "id",
            "polarity",
            "label",
            vector["size"].alias("vector_size"),
            size(vector["indices"]).alias("n_features"),
            array_join(vector["indices"].cast("array<string>"), ",").alias("features"),
        )
