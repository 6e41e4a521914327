"""Explode texts and bags of n-grams into one row per term."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from threadmood.functions import ColumnOrName
from threadmood.functions.ngrams import NGRAM_SIZES, mask_punctuation, ngram_at
from threadmood.functions.text import tokenize


def explode_terms(
    df: DataFrame, *keep_cols: ColumnOrName, text_col: str = "body"
) -> DataFrame:
    """Explode raw text into one row of `keep_cols`, `gram_size` and `term` per term occurrence.

    N-grams are built row by row in generated code, which is cheaper than building a bag first.
    """
    tokens_df = _explode_with_position(
        df.select(*keep_cols, mask_punctuation(tokenize(text_col)).alias("_items"))
    )
    ngrams = (
        struct(
            lit(size).alias("gram_size"),
            ngram_at(col("_items"), col("_position"), size).alias("term"),
        )
        for size in NGRAM_SIZES
    )
    terms_df = tokens_df.select("*", inline(array(*ngrams))).filter(
        col("term").isNotNull()
    )
    return terms_df.drop("_items", "_position", "_item")


def explode_bags(bags_df: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Explode `ngrams` into rows of `keep_cols` and `term`.

    `is_first` is true exactly once for each distinct term in a bag.
    """
    terms_df = _explode_with_position(
        bags_df.select(*keep_cols, sort_array("ngrams").alias("_items"))
    )
    previous_term = get("_items", col("_position") - 1)
    flagged_df = terms_df.filter(col("_item").isNotNull()).withColumns(
        {"term": col("_item"), "is_first": ~previous_term.eqNullSafe(col("_item"))}
    )
    return flagged_df.drop("_items", "_position", "_item")


def _explode_with_position(df: DataFrame) -> DataFrame:
    # Use an outer explode: for an inner one, Spark adds a size filter that recomputes the array.
    return df.select("*", posexplode_outer("_items").alias("_position", "_item"))
