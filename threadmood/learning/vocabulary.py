"""Vocabulary construction and bag-of-terms vectorization for the classifiers."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    row_number,
    when,
)

from threadmood.functions import ColumnOrName
from threadmood.functions.ngrams import NGRAM_SIZES
from threadmood.functions.text import PUNCTUATION_MARKS, normalize
from threadmood.learning import batches
from threadmood.operators.bags import explode_bags
from threadmood.sources.scratch import materialize

MAX_TERMS = 2**18
RANKED_TERMS_SCHEMA = (
    "term string, term_index int, occurrences bigint, n_examples bigint"
)

# Pickle the batch functions by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(batches)


class Vocabulary:
    """An ordered list of terms broadcast to every executor. The caller controls its size."""

    def __init__(self, spark: SparkSession, terms: Sequence[str]):
        if any(" " in term for term in terms):
            raise ValueError("the words of a term are joined by '_' and not by spaces")
        self._spark = spark
        self.terms = list(terms)
        self._vectorizer = _vectorizer(spark, terms) if terms else None

    def __len__(self) -> int:
        return len(self.terms)

    @classmethod
    def from_table(cls, ranked_terms: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the `term` and `term_index` columns produced by `rank_terms`."""
        table = ranked_terms.select("term", "term_index").toArrow()
        return cls(
            ranked_terms.sparkSession, table.sort_by("term_index")["term"].to_pylist()
        )

    def vectorize(self, bags: DataFrame, binary: bool = True) -> DataFrame:
        """Add `features`, a sparse binary or count vector of the in-vocabulary terms in `ngrams`.

        A null bag is treated as empty.
        """
        if self._vectorizer is None:
            return bags.withColumn(
                "features", array_to_vector(array().cast("array<double>"))
            )
        filled_df = bags.withColumn("_bag", coalesce("ngrams", array()))
        vectors = self._vectorizer.transform(
            filled_df, {self._vectorizer.binary: binary}
        )
        return vectors.select(
            *bags.columns, strip_vector_metadata("_vector", len(self))
        )

    def weigher(
        self, coefficients: Mapping[str, np.ndarray]
    ) -> Callable[[ColumnOrName], Column]:
        """Return a function that applies `batches.compute_text_log_odds` to a raw text column."""
        terms = pa.array(self.terms, pa.string())
        broadcast = self._spark.sparkContext.broadcast((terms, coefficients))
        score_fields = ", ".join(f"{name} double" for name in coefficients)

        @arrow_udf(f"ngrams array<string>, known_terms int, {score_fields}")
        def score_texts(texts: pa.Array) -> pa.Array:
            return batches.compute_text_log_odds(
                texts, PUNCTUATION_MARKS, NGRAM_SIZES, *broadcast.value
            )

        return lambda text: score_texts(normalize(text))


def batched_term_bag(text: ColumnOrName) -> Column:
    """Compute the `term_bag` of a raw text column with a vectorized Arrow UDF."""

    @arrow_udf("array<string>")
    def term_bags(texts: pa.Array) -> pa.Array:
        return batches.map_in_chunks(
            lambda chunk: batches.build_term_bags(
                chunk, PUNCTUATION_MARKS, NGRAM_SIZES
            ),
            texts,
        )

    return when(isnotnull(text), term_bags(normalize(text)))


def _vectorizer(spark: SparkSession, terms: Sequence[str]) -> CountVectorizerModel:
    # `CountVectorizerModel.from_vocabulary` makes one JVM call per term, which takes almost a
    # minute for a full vocabulary. Pass all terms in a single string instead.
    java_terms = spark._jvm.java.util.regex.Pattern.compile(" ").split(
        " ".join(terms), -1
    )
    model = CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )
    return model.setInputCol("_bag").setOutputCol("_vector")


def strip_vector_metadata(column: str, size: int) -> Column:
    """Alias a vector column as `features`, keeping only its size in the metadata.

    MLlib stores metadata for every vector element, which would bloat each task and output file.
    """
    return col(column).alias("features", metadata={"ml_attr": {"num_attrs": size}})


def rank_terms(bags: DataFrame, size: int = MAX_TERMS) -> DataFrame:
    """Return the `size` most frequent terms in `ngrams`.

    Each `term` comes with its `term_index`, `occurrences` and `n_examples`. Ties are broken by
    code-point order, so the result does not depend on input order or partitioning.
    """
    counts = materialize(
        explode_bags(bags)
        .groupBy("term")
        .agg(
            F.count("*").alias("occurrences"), count_if("is_first").alias("n_examples")
        ),
        "term-counts",
    )
    # Without this filter, every partition would send its own top `size` rows to the final merge.
    candidates = counts.filter(
        col("occurrences") >= _min_occurrence_threshold(counts, size)
    )
    order = [desc("occurrences"), asc("term")]
    top_terms = candidates.orderBy(*order).limit(size)
    # The window is unpartitioned, but the limit above caps it at `size` rows.
    term_index = (row_number().over(Window.orderBy(*order)) - 1).alias("term_index")
    return top_terms.select("term", term_index, "occurrences", "n_examples")


def _min_occurrence_threshold(counts: DataFrame, size: int) -> int:
    histogram = counts.groupBy("occurrences").count().orderBy(desc("occurrences"))
    n_terms = 0
    for occurrences, count in histogram.take(size):
        n_terms += count
        if n_terms >= size:
            return occurrences
    return 1
