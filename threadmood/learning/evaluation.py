"""Evaluation of classifiers against manually labelled examples.

These functions take predictions: rows with a binary `label`, its predicted `probability` and, where
stated, `polarity` and `flag`. Probabilities are rounded to nine decimals so that differences in
floating-point summation order do not break ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    row_number,
    sequence,
    try_divide,
    when,
)

from threadmood.functions.polarity import POLARITIES, unpivot_polarities
from threadmood.learning.model import SentimentModel
from threadmood.operators.ranking import add_running_totals
from threadmood.operators.skew import join_skewed
from threadmood.operators.tallies import dimension
from threadmood.sources.files import create_small_dataframe
from threadmood.sources.scratch import materialize

CONFUSION_MATRIX_COLUMNS = ("tp", "fp", "fn", "tn")
_DECIMALS = 9
_PROBABILITY_SCALE = 10**_DECIMALS


def score_examples(examples: DataFrame, model: SentimentModel) -> DataFrame:
    """Return one prediction per labelled example and polarity, keeping `id` and `created_utc`."""
    unpivoted = unpivot_polarities(
        label=("positive", "negative"),
        probability=("p_pos", "p_neg"),
        flag=("pos", "neg"),
    )
    return model.flag(examples).select("id", "created_utc", unpivoted)


def fill_missing_polarities(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Add a row for each missing `polarity`, with 0 in `count_cols` and null elsewhere."""
    polarities_df = create_small_dataframe(
        df.sparkSession, [(p,) for p in POLARITIES], "polarity string"
    )
    return polarities_df.join(df, "polarity", "left").fillna(0, list(count_cols))


def _quantize_probability() -> Column:
    """Return `probability` as an integer in units of 1e-9."""
    return rint(F.round("probability", _DECIMALS) * _PROBABILITY_SCALE).cast("long")


def _label_counts() -> list[Column]:
    label = col("label")
    return [count_if(label == 1).alias("n_ones"), count_if(label == 0).alias("n_zeros")]


def _histogram(
    predictions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count labels per `keys` and distinct probability; `rank` sorts by descending probability."""
    counts = predictions.groupBy(
        *keys, (_PROBABILITY_SCALE - _quantize_probability()).alias("rank")
    ).agg(*_label_counts(), *extra_aggs)
    return materialize(counts, "probability-counts")


def _cumulative_totals_desc(
    histogram: DataFrame, keys: Sequence[str], **totals: str
) -> DataFrame:
    return add_running_totals(
        histogram, keys, "rank", totals, bits=_PROBABILITY_SCALE.bit_length()
    )


def area_under_roc(
    predictions: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return `n_ones`, `n_zeros`, the exact `auc` and a count of each named condition per `keys`.

    `auc` is the fraction of (label 1, label 0) pairs ranked correctly, with ties counting as half.
    It is computed from a running count of label 1 rather than by enumerating pairs, and is null if
    either class is missing.
    """
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    ranked = _cumulative_totals_desc(
        _histogram(predictions, keys, *counts), keys, ones_so_far="n_ones"
    )
    concordant_pairs = F.sum(col("n_zeros") * (col("ones_so_far") - col("n_ones") / 2))
    return ranked.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_ones", "n_zeros", *conditions)),
        try_divide(
            concordant_pairs, F.sum("n_ones").cast("double") * F.sum("n_zeros")
        ).alias("auc"),
    )


def roc_curve(predictions: DataFrame) -> DataFrame:
    """Return one ROC point per `polarity` and distinct probability, numbered from the highest."""
    histogram = _histogram(predictions, ["polarity"])
    totals = histogram.groupBy("polarity").agg(
        F.sum("n_ones").alias("all_ones"), F.sum("n_zeros").alias("all_zeros")
    )
    points = _cumulative_totals_desc(
        histogram.withColumn("one", lit(1)),
        ["polarity"],
        point="one",
        tp="n_ones",
        fp="n_zeros",
    )
    return join_skewed(points, totals, "polarity", left_keys=histogram).select(
        "polarity",
        "point",
        ((_PROBABILITY_SCALE - col("rank")) / _PROBABILITY_SCALE).alias("threshold"),
        "tp",
        "fp",
        try_divide("tp", "all_ones").alias("tpr"),
        try_divide("fp", "all_zeros").alias("fpr"),
    )


def cutoff_sweep(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix and metrics per `polarity` for each cutoff from 1% to 99%.

    `is_best` marks the cutoff with the highest F1 score.
    """
    percent = ceil(_quantize_probability() / (_PROBABILITY_SCALE // 100)).alias(
        "percent"
    )
    counts = predictions.groupBy("polarity", percent).agg(*_label_counts())
    is_flagged = col("percent") > col("cutoff_pct")

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    tp, fp, fn = col("tp"), col("fp"), col("fn")
    f1_window = Window.partitionBy("polarity").orderBy(
        desc_nulls_last("f1"), "cutoff_pct"
    )
    return (
        fill_missing_polarities(counts, ["n_ones", "n_zeros"])
        .withColumn("cutoff_pct", explode(sequence(lit(1), lit(99))))
        .groupBy("polarity", "cutoff_pct")
        .agg(
            sum_if(is_flagged, "n_ones").alias("tp"),
            sum_if(is_flagged, "n_zeros").alias("fp"),
            sum_if(~is_flagged, "n_ones").alias("fn"),
            sum_if(~is_flagged, "n_zeros").alias("tn"),
        )
        .withColumns(
            {
                "precision": try_divide(tp, tp + fp),
                "recall": try_divide(tp, tp + fn),
                "f1": try_divide(2 * tp, 2 * tp + fp + fn),
            }
        )
        .withColumn("is_best", row_number().over(f1_window) == 1)
    )


def calibration_bins(predictions: DataFrame, n_bins: int = 20) -> DataFrame:
    """Return the predicted rate, observed rate and Brier score per `polarity` and bin."""
    quantized_df = predictions.select(
        "polarity", "label", _quantize_probability().alias("steps")
    )
    probability = col("steps") / _PROBABILITY_SCALE
    bin_index = least(
        floor(col("steps") * n_bins / _PROBABILITY_SCALE), lit(n_bins - 1)
    ).cast("int")
    return quantized_df.groupBy("polarity", bin_index.alias("bin")).agg(
        count("*").alias("n_examples"),
        avg(probability).alias("mean_probability"),
        avg("label").alias("observed_rate"),
        avg((probability - col("label")) ** 2).alias("brier"),
    )


def classification_metrics_by(predictions: DataFrame, key: str) -> DataFrame:
    """Return the precision and recall of `flag`, and the `auc`, per `polarity` and `key`."""
    is_flagged = col("flag") == 1
    counts = area_under_roc(
        predictions.select("polarity", dimension(key), "label", "probability", "flag"),
        ["polarity", key],
        n_flagged=is_flagged,
        tp=is_flagged & (col("label") == 1),
    )
    return counts.select(
        "polarity",
        key,
        (col("n_ones") + col("n_zeros")).alias("n_examples"),
        try_divide("tp", "n_flagged").alias("precision"),
        try_divide("tp", "n_ones").alias("recall"),
        "auc",
    )


def corrected_rates(monthly_counts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each month's observed flag rate and estimated true prevalence, per `polarity`.

    Uses the Rogan-Gladen estimator, which corrects for the true and false positive rates of `flag`.
    The estimate is null if the classifier is no better than chance.
    """
    rates_df = predictions.groupBy("polarity").agg(
        avg(when(col("label") == 1, col("flag"))).alias("tpr"),
        avg(when(col("label") == 0, col("flag"))).alias("fpr"),
    )
    unpivoted_df = monthly_counts.select(
        "month", "n_comments", unpivot_polarities(flagged=("n_pos", "n_neg"))
    )
    tpr = col("tpr")
    fpr = col("fpr")
    flag_rate = col("flagged") / col("n_comments")
    corrected = greatest(lit(0.0), least(lit(1.0), (flag_rate - fpr) / (tpr - fpr)))
    return unpivoted_df.join(rates_df, "polarity", "left").select(
        "polarity",
        "month",
        "n_comments",
        flag_rate.alias("flag_rate"),
        tpr,
        fpr,
        when(tpr > fpr, corrected).alias("corrected_rate"),
    )
