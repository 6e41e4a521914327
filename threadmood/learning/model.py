"""Sentiment model: a shared vocabulary, plus a classifier and a cutoff per polarity."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    count,
    explode,
    isnotnull,
    sha2,
    size,
    unhex,
    unwrap_udt,
    when,
)

from threadmood.functions import ColumnOrName
from threadmood.functions.ngrams import term_bag
from threadmood.functions.polarity import POLARITIES, Cutoffs, above_cutoff, sigmoid
from threadmood.learning.classifier import Classifier
from threadmood.learning.vocabulary import MAX_TERMS, Vocabulary
from threadmood.operators.skew import join_skewed
from threadmood.sources import schemas
from threadmood.sources.files import create_small_dataframe
from threadmood.sources.forum import Forum
from threadmood.sources.scratch import materialize
from threadmood.sources.sizes import estimate_size_bytes

MODEL_TABLES = ("model_terms", "model_intercepts")
MAX_BROADCAST_BYTES = 64 * 2**20


class SentimentModel(ABC):
    """Base class for models that predict a probability and a flag per polarity from text."""

    def __init__(self, cutoffs: Cutoffs):
        self.cutoffs = cutoffs

    @abstractmethod
    def probabilities(self, bags: DataFrame) -> DataFrame:
        """Add `known_terms`, `p_pos` and `p_neg` from `ngrams`, treating a null array as empty."""

    @abstractmethod
    def tables(self, spark: SparkSession, name: str) -> tuple[DataFrame, DataFrame]:
        """Export the model as the `model_terms` and `model_intercepts` tables."""

    def save(self, spark: SparkSession, folder: str, name: str) -> None:
        """Write both model tables to `folder` as Parquet, readable by `load_model`."""
        for table_name, table in zip(MODEL_TABLES, self.tables(spark, name)):
            table.write.parquet(Forum(spark, folder).path(table_name))

    def flag(self, df: DataFrame, text_col: ColumnOrName = "body") -> DataFrame:
        """Add `ngrams`, `known_terms`, `p_pos`, `p_neg`, `pos` and `neg` (null for null text)."""
        return self._with_flags(
            self.probabilities(df.withColumn("ngrams", term_bag(text_col))), text_col
        )

    def flag_in_batches(
        self, df: DataFrame, text_col: ColumnOrName = "body"
    ) -> DataFrame:
        """Return the same rows as `flag`, scoring in Python workers if faster for this model."""
        return self.flag(df, text_col)

    def _with_flags(self, scored_df: DataFrame, text_col: ColumnOrName) -> DataFrame:
        output_cols = {
            "known_terms": F.col("known_terms"),
            "p_pos": F.col("p_pos"),
            "p_neg": F.col("p_neg"),
            "pos": above_cutoff("p_pos", self.cutoffs.pos),
            "neg": above_cutoff("p_neg", self.cutoffs.neg),
        }
        has_text = isnotnull(text_col)
        return scored_df.withColumns(
            {name: when(has_text, col) for name, col in output_cols.items()}
        )


class BroadcastModel(SentimentModel):
    """A model broadcast to every executor, so that scoring needs no shuffle."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        classifiers: Mapping[str, Classifier],
        cutoffs: Cutoffs = Cutoffs(),
    ):
        super().__init__(cutoffs)
        self.vocabulary = vocabulary
        self.classifiers = classifiers

    def probabilities(self, bags: DataFrame) -> DataFrame:
        df = self.vocabulary.vectorize(bags)
        df = df.withColumn("known_terms", size(unwrap_udt("features")["values"]))
        for polarity in POLARITIES:
            df = self.classifiers[polarity].predict(df, f"p_{polarity}")
        return df.drop("features")

    def flag_in_batches(
        self, df: DataFrame, text_col: ColumnOrName = "body"
    ) -> DataFrame:
        scores = F.col("_weighed")
        scored_df = df.withColumn("_weighed", self._weigh(text_col)).withColumns(
            {
                "ngrams": when(isnotnull(text_col), scores["ngrams"]),
                "known_terms": scores["known_terms"],
                **{
                    f"p_{polarity}": sigmoid(scores[polarity])
                    for polarity in POLARITIES
                },
            }
        )
        return self._with_flags(scored_df.drop("_weighed"), text_col)

    @cached_property
    def _weigh(self) -> Callable[[ColumnOrName], Column]:
        return self.vocabulary.weigher(
            {p: self.classifiers[p].coefficients for p in POLARITIES}
        )

    def tables(self, spark: SparkSession, name: str) -> tuple[DataFrame, DataFrame]:
        pos, neg = (self.classifiers[polarity] for polarity in POLARITIES)
        columns = [
            pa.array(self.vocabulary.terms, pa.string()),
            pos.weights,
            neg.weights,
        ]
        terms = spark.createDataFrame(
            pa.table(columns, names=schemas.MODEL_TERMS.names)
        )
        row = (name, pos.intercept, neg.intercept)
        return terms, create_small_dataframe(spark, [row], schemas.MODEL_INTERCEPTS)


class JoinedModel(SentimentModel):
    """A model too large to broadcast, which scores by joining terms to a weights table."""

    def __init__(
        self,
        terms: DataFrame,
        intercepts: Mapping[str, float],
        cutoffs: Cutoffs = Cutoffs(),
    ):
        super().__init__(cutoffs)
        self.terms = terms
        self.intercepts = intercepts

    def probabilities(self, bags: DataFrame) -> DataFrame:
        bag_hash = unhex(sha2(array_join("ngrams", " "), 256))
        keyed_df = materialize(bags.withColumn("_bag", bag_hash), "bags")
        bag_terms_df = keyed_df.select(
            "_bag", explode("ngrams").alias("term")
        ).distinct()
        weight_sums_df = (
            join_skewed(bag_terms_df, self.terms, "term")
            .groupBy("_bag")
            .agg(
                count("*").alias("_n"),
                *(F.sum(f"{p}_weight").alias(f"_{p}") for p in POLARITIES),
            )
        )
        joined_df = join_skewed(keyed_df, weight_sums_df, "_bag", "left").fillna(
            0, ["_n", "_pos", "_neg"]
        )
        return joined_df.select(
            *bags.columns,
            F.col("_n").cast("int").alias("known_terms"),
            *(
                sigmoid(F.col(f"_{p}") + self.intercepts[p]).alias(f"p_{p}")
                for p in POLARITIES
            ),
        )

    def tables(self, spark: SparkSession, name: str) -> tuple[DataFrame, DataFrame]:
        row = (name, *(self.intercepts[polarity] for polarity in POLARITIES))
        terms = self.terms.select(*schemas.MODEL_TERMS.names)
        return terms, create_small_dataframe(spark, [row], schemas.MODEL_INTERCEPTS)


def model_from_tables(
    terms: DataFrame,
    intercepts: DataFrame,
    cutoffs: Cutoffs = Cutoffs(),
    max_broadcast_terms: int = MAX_TERMS,
) -> SentimentModel:
    """Build a `BroadcastModel` if the weights are small enough, or a `JoinedModel` otherwise."""
    rows = intercepts.take(2)
    if len(rows) != 1:
        raise ValueError("a saved model has exactly one row of intercepts")
    intercept_map = {
        polarity: rows[0][f"{polarity}_intercept"] for polarity in POLARITIES
    }
    # Extracted n-grams never contain spaces, so terms that do can never match.
    terms = terms.filter(~F.col("term").contains(" "))
    if estimate_size_bytes(terms) <= MAX_BROADCAST_BYTES:
        table = terms.limit(max_broadcast_terms + 1).toArrow()
        if table.num_rows <= max_broadcast_terms:
            table = table.sort_by("term")
            vocabulary = Vocabulary(terms.sparkSession, table["term"].to_pylist())
            classifiers = {
                p: Classifier(table[f"{p}_weight"].to_numpy(), intercept_map[p])
                for p in intercept_map
            }
            return BroadcastModel(vocabulary, classifiers, cutoffs)
    return JoinedModel(terms, intercept_map, cutoffs)


def load_model(forum: Forum, cutoffs: Cutoffs = Cutoffs()) -> SentimentModel:
    """Load a model from a folder's `model_terms` and `model_intercepts` tables."""
    return model_from_tables(*map(forum.table, MODEL_TABLES), cutoffs)
