"""Data quality checks on the inputs, and a breakdown of the comments that scoring drops."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from threadmood.learning.model import SentimentModel
from threadmood.operators.comments import prepare_comments, is_quote, is_sarcastic
from threadmood.operators.labels import NEGATIVE_LABEL, NEUTRAL_LABEL, POSITIVE_LABEL
from threadmood.operators.tallies import counts_to_rates


def audit_inputs(
    comments_df: DataFrame,
    submissions_df: DataFrame,
    labels_df: DataFrame,
    states_df: DataFrame,
) -> DataFrame:
    """Return one row per table and check, with the total and failing row counts.

    Keys are aggregated before joining, so hot keys and null keys add only one row each to a join.
    """
    link_counts_df = _count_key_matches(
        prepare_comments(comments_df), "submission_id", submissions_df, "id"
    )
    label_counts_df = _count_key_matches(labels_df, "input_id", comments_df, "id")
    flair_counts_df = _count_key_matches(
        comments_df, "author_flair_text", states_df, "state_name"
    )

    child_count = col("pointing")
    parent_count = col("pointed_at")
    has_key = isnotnull("key")
    orphan_count = when(parent_count.isNull(), child_count)
    is_valid_label = col("label_text").isin(
        POSITIVE_LABEL, NEUTRAL_LABEL, NEGATIVE_LABEL
    )
    metric_dfs = [
        _sum_metrics(
            comments_df,
            comments={
                "rows": lit(1),
                "null_body": isnull("body"),
                "null_time": isnull("created_utc"),
                "future_time": col("created_utc") > col("retrieved_on"),
            },
        ),
        _sum_metrics(
            submissions_df, submissions={"rows": lit(1), "null_title": isnull("title")}
        ),
        _sum_metrics(
            labels_df,
            hand_labels={"rows": lit(1), "odd_label": ~is_valid_label.eqNullSafe(True)},
        ),
        _sum_metrics(
            flair_counts_df, comments={"unknown_flair": when(has_key, orphan_count)}
        ),
        _sum_metrics(
            link_counts_df,
            comments={"no_submission": orphan_count},
            submissions={
                "repeated_id": parent_count - 1,
                "no_comments": when(child_count.isNull(), parent_count),
            },
        ),
        _sum_metrics(
            label_counts_df,
            comments={"repeated_id": parent_count - 1},
            hand_labels={
                "no_comment": orphan_count,
                "repeated_id": when(has_key, child_count - 1),
            },
        ),
    ]
    row_count = F.max(when(col("name") == "rows", col("total")))
    return (
        reduce(DataFrame.union, metric_dfs)
        .select(
            "table_name",
            "name",
            row_count.over(Window.partitionBy("table_name")),
            "total",
        )
        .filter(col("name") != "rows")
        .toDF("table_name", "check_name", "n_rows", "n_failed")
    )


def _count_key_matches(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Count child rows (`pointing`) and parent rows (`pointed_at`) per key; null if none."""
    child_counts_df = child_df.groupBy(foreign_key).count().toDF("key", "pointing")
    return child_counts_df.join(
        parent_df.groupBy(key).count().toDF("key", "pointed_at"), "key", "full"
    )


def _sum_metrics(df: DataFrame, **metrics_by_table: dict[str, Column]) -> DataFrame:
    """Sum all metrics in one pass, returning a row of `table_name`, `name` and `total` for each."""
    totals = [
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("name"),
            coalesce(F.sum(expr.cast("long")), lit(0)).alias("total"),
        )
        for table, metrics in metrics_by_table.items()
        for name, expr in metrics.items()
    ]
    return df.agg(array(*totals).alias("totals")).select(inline("totals"))


def build_scoring_funnel(
    comments_df: DataFrame, submissions_df: DataFrame, model: SentimentModel
) -> DataFrame:
    """Return comment counts and sentiment rates by `outcome`: `scored` or the first drop reason."""
    body_outcome = (
        when(isnull("body"), "null_body")
        .when(is_sarcastic(), "sarcasm")
        .when(is_quote(), "quote")
        .otherwise("scored")
    )
    count_aggs = {
        "n_comments": count("*"),
        "n_texts": count("body"),
        "n_pos": F.sum("pos"),
        "n_neg": F.sum("neg"),
    }
    per_submission_df = (
        model.flag(prepare_comments(comments_df))
        .groupBy("submission_id", body_outcome.alias("outcome"))
        .agg(*(expr.alias(name) for name, expr in count_aggs.items()))
    )
    submission_ids_df = submissions_df.select(
        col("id").alias("submission_id"), lit(True).alias("stored")
    )
    outcome = when(col("stored"), col("outcome")).otherwise("no_submission")
    totals_df = (
        per_submission_df.join(submission_ids_df.distinct(), "submission_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(*(F.sum(name).alias(name) for name in count_aggs))
    )
    return counts_to_rates(totals_df, out_of="n_texts").drop("n_texts")
