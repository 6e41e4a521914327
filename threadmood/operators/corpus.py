"""Corpus term statistics, used to size a vocabulary and detect vocabulary drift."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from threadmood.functions.lines import drop_surrogate_escapes, get_json_string_field
from threadmood.functions.ngrams import (
    flatten_ngram_lists,
    ngram_lists,
    sanitize,
    format_ngram_columns,
)
from threadmood.functions.text import (
    CONTRACTIONS,
    extract_apostrophe_forms,
    drop_non_ascii,
    tokenize,
)
from threadmood.operators.bags import explode_terms
from threadmood.operators.tallies import dimension, expand_for_subtotals
from threadmood.sources.sizes import portions

_SKETCH_MERGE_GROUPS = 256


def clean_lines(lines_df: DataFrame, field: str = "body") -> DataFrame:
    """Replace each JSON `line` with the four `sanitize` columns for the ASCII text of its `field`.

    The columns are null if the line is not a JSON object with a string value in `field`.
    """
    text = drop_non_ascii(get_json_string_field(drop_surrogate_escapes("line"), field))
    other_cols = [name for name in lines_df.columns if name != "line"]
    return lines_df.withColumn("_cleaned", sanitize(text)).select(
        *other_cols, "_cleaned.*"
    )


def describe_ngrams(comments_df: DataFrame) -> DataFrame:
    """Return each comment's n-gram lists as strings, with its total and distinct term counts."""
    ngrams_df = comments_df.select("id", ngram_lists(tokenize("body")).alias("lists"))
    has_body = col("lists")[0].isNotNull()
    return ngrams_df.withColumn("bag", flatten_ngram_lists(col("lists"))).select(
        "id",
        *format_ngram_columns(col("lists")),
        when(has_body, size("bag")).alias("n_terms"),
        when(has_body, size(array_distinct("bag"))).alias("n_distinct"),
    )


def count_apostrophe_forms(comments_df: DataFrame) -> DataFrame:
    """Count each apostrophe form in the raw bodies and flag whether text cleaning keeps it."""
    forms_df = comments_df.filter(col("body").contains("'")).select(
        explode(extract_apostrophe_forms("body")).alias("form")
    )
    counts_df = forms_df.groupBy("form").agg(count("*").alias("occurrences"))
    return counts_df.withColumn("kept", col("form").isin(*CONTRACTIONS))


def compute_vocabulary_coverage(
    comments_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Compute exact total and in-vocabulary term counts per month and n-gram size.

    `vocabulary_df` must be unique on `term`.
    """
    # Each task holds its distinct terms in memory, so use small partitions with narrow time ranges.
    texts_df = comments_df.select("created_utc", "body")
    partitioned_df = texts_df.repartitionByRange(
        portions(comments_df), "created_utc", xxhash64("body")
    )
    terms_df = explode_terms(partitioned_df, dimension("month"))
    counts_df = terms_df.groupBy("month", "gram_size", "term").count()
    known_terms_df = vocabulary_df.select("term", lit(True).alias("known"))
    totals_df = (
        counts_df.join(known_terms_df, "term", "left")
        .groupBy("month", "gram_size")
        .agg(
            F.sum("count").alias("occurrences"),
            F.sum(when(col("known"), col("count")).otherwise(0)).alias(
                "known_occurrences"
            ),
            count("*").alias("distinct_terms"),
            count("known").alias("known_terms"),
        )
    )
    return totals_df.withColumn(
        "coverage", col("known_occurrences") / col("occurrences")
    )


def _sketch_merge_group() -> Column:
    """Return the key for a two-stage merge, so no task receives a sketch from every partition."""
    return (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group")


def approx_distinct_terms(comments_df: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Count occurrences and estimate distinct terms per n-gram size, by month and for `all`.

    Only HyperLogLog sketches are shuffled. With 15 bits their standard error is 0.6%.
    """
    monthly_sketches_df = (
        explode_terms(comments_df, dimension("month"), _sketch_merge_group())
        .groupBy("month", "gram_size", "merge_group")
        .agg(
            count("*").alias("count"),
            hll_sketch_agg("term", sketch_bits).alias("sketch"),
        )
    )
    return (
        expand_for_subtotals(monthly_sketches_df, "month")
        .groupBy("month", "gram_size")
        .agg(
            F.sum("count").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )


def approx_frequent_terms(
    comments_df: DataFrame, inverse_support: int = 5_000
) -> DataFrame:
    """Find the terms with at least `total / inverse_support` occurrences, per n-gram size.

    Only frequent-items sketches are shuffled. `occurrences` never underestimates, and overestimates
    by less than half the threshold, so no term below half the threshold is returned.
    """
    # A sketch tracks items in 3/4 of its slots, with a maximum error of 3.5 / num_slots * total.
    num_slots = 2 ** math.ceil(math.log2(3.5 * 2 * inverse_support))
    max_tracked = num_slots * 3 // 4
    partial_sketches_df = (
        explode_terms(comments_df, _sketch_merge_group())
        .groupBy("gram_size", "merge_group")
        .agg(
            count("*").alias("count"),
            expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
        )
    )
    top_terms = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {2 * inverse_support})"
    )
    return (
        partial_sketches_df.groupBy("gram_size")
        .agg(top_terms.alias("top"), F.sum("count").alias("total"))
        .select("gram_size", inline("top").alias("term", "occurrences"), "total")
        .filter(col("occurrences") * inverse_support >= col("total"))
    )
