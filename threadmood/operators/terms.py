"""Term-level sentiment analysis: rates, trends, label association and prediction explanations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    date_add,
    dense_rank,
    desc,
    explode,
    lit,
    try_divide,
)

from threadmood.functions.ngrams import term_bag
from threadmood.functions.polarity import unpivot_polarities
from threadmood.operators.bags import explode_bags
from threadmood.operators.ranking import top_k_per_group
from threadmood.operators.sieve import BloomFilter
from threadmood.operators.skew import join_skewed
from threadmood.operators.tallies import dimension, flag_count_aggs, counts_to_rates
from threadmood.sources.files import ARCHIVE_CODEC
from threadmood.sources.scratch import materialize


def compute_term_rates(scored: DataFrame, min_comments: int = 10) -> DataFrame:
    """Compute comment count, occurrences and rates for terms in at least `min_comments` rows."""
    is_first = col("is_first").cast("int")
    counts = (
        explode_bags(scored, "pos", "neg")
        .filter(col("term") != "")
        .groupBy("term")
        .agg(
            F.sum(is_first).alias("n_comments"),
            F.count("*").alias("occurrences"),
            F.sum(is_first * col("pos")).alias("n_pos"),
            F.sum(is_first * col("neg")).alias("n_neg"),
        )
    )
    return counts_to_rates(counts.filter(col("n_comments") >= min_comments))


def trending_terms(
    scored: DataFrame, size: int = 20, min_comments: int = 5
) -> DataFrame:
    """Return each week's top `size` terms by week-over-week growth in mentions, with their rates.

    `growth` uses add-one smoothing, so it is defined for new terms. A week is excluded if the
    previous week has no scored rows, since there is no baseline.
    """
    mentions = explode_bags(
        scored.filter(col("created_utc").isNotNull()), dimension("week"), "pos", "neg"
    ).filter("is_first")
    weekly = mentions.groupBy("week", "term").agg(*flag_count_aggs())
    weekly = materialize(weekly, "weekly-terms", ARCHIVE_CODEC)
    previous_week = weekly.select(
        date_add("week", 7).alias("week"), "term", col("n_comments").alias("n_before")
    )
    frequent = weekly.filter((col("term") != "") & (col("n_comments") >= min_comments))
    candidates = (
        frequent.join(
            BloomFilter(frequent.select("week", "term")).passed(previous_week),
            ["week", "term"],
            "left",
        )
        .fillna(0, ["n_before"])
        .withColumn("growth", (col("n_comments") + 1) / (col("n_before") + 1))
    )
    order_by = [desc("growth"), desc("n_comments"), "term"]
    top = top_k_per_group(candidates, ["week"], order_by, size)
    with_baseline = top.join(
        previous_week.select("week").distinct(), "week", "left_semi"
    )
    return counts_to_rates(with_baseline).select(
        "week",
        "place",
        "term",
        "n_comments",
        "n_before",
        "growth",
        "positive",
        "negative",
    )


def compute_label_association(examples: DataFrame, min_examples: int = 5) -> DataFrame:
    """Compute chi-square and smoothed odds ratio between each term's presence and each target."""
    count_aggs = [
        F.count("*"),
        count_if(col("positive") == 1),
        count_if(col("negative") == 1),
    ]
    total, *target_totals = (
        lit(float(count)) for count in examples.agg(*count_aggs).first()
    )
    counts = (
        explode_bags(
            examples.withColumn("ngrams", term_bag("body")), "positive", "negative"
        )
        .filter("is_first")
        .groupBy("term")
        .agg(*count_aggs)
        .toDF("term", "n_with_term", "n_pos", "n_neg")
        .filter(col("n_with_term") >= min_examples)
        .select(
            "*",
            unpivot_polarities(
                n_ones=("n_pos", "n_neg"), total_ones=tuple(target_totals)
            ),
        )
    )
    # 2x2 contingency table: term present (a, b) or absent (c, d), target 1 (a, c) or 0 (b, d).
    a = col("n_ones").cast("double")
    b = col("n_with_term") - a
    c = col("total_ones") - a
    d = total - col("n_with_term") - c
    marginal_product = (a + b) * (c + d) * (a + c) * (b + d)
    return counts.select(
        "term",
        "polarity",
        "n_with_term",
        "n_ones",
        try_divide(total * (a * d - b * c) ** 2, marginal_product).alias("chi_square"),
        ((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))).alias("odds_ratio"),
    )


def explain_flags(
    flagged: DataFrame, model_terms: DataFrame, size: int = 3
) -> DataFrame:
    """Return the `size` terms with the largest positive weight for each flag set on a record.

    Duplicate records (same `id` and `retrieved_on`) count once. Only the selected terms are
    shuffled.
    """
    flag_keys = ["id", "retrieved_on", "polarity"]
    active_flags = flagged.select("*", unpivot_polarities(flag=("pos", "neg"))).filter(
        "flag = 1"
    )
    mentions = active_flags.select(
        *flag_keys, explode(array_distinct("ngrams")).alias("term")
    )
    weights = model_terms.select(
        "term", unpivot_polarities(weight=("pos_weight", "neg_weight"))
    )
    contributions = join_skewed(
        mentions, weights.filter(col("weight") > 0), ["polarity", "term"]
    )
    rank = dense_rank().over(
        Window.partitionBy(*flag_keys).orderBy(desc("weight"), "term")
    )
    top = contributions.withColumn("place", rank).filter(col("place") <= size)
    return top.select(*flag_keys, "place", "term", "weight").distinct()
