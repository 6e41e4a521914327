"""Additional state-level sentiment metrics: monthly rates and rates weighted equally by author."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from threadmood.operators.tallies import (
    merge_tallies,
    counts_to_rates,
    expand_for_subtotals,
)

DELETED_AUTHOR = "[deleted]"


def compute_state_month_totals(tallies: DataFrame) -> DataFrame:
    """Compute rates and standard errors per `state` and `month`, with `all` (sub)total rows."""
    totals = counts_to_rates(
        merge_tallies(expand_for_subtotals(tallies, "state", "month"), "state", "month")
    )
    return totals.withColumns(
        {
            f"{rate}_error": sqrt(col(rate) * (1 - col(rate)) / col("n_comments"))
            for rate in ("positive", "negative")
        }
    )


def compute_author_weighted_rates(tallies: DataFrame) -> DataFrame:
    """Average the per-author rates within each state, excluding deleted and null authors.

    `tallies` must have one row per `state` and `author`.
    """
    return (
        counts_to_rates(tallies.filter(col("author") != DELETED_AUTHOR))
        .groupBy("state")
        .agg(
            F.sum("n_comments").alias("n_comments"),
            count("*").alias("n_authors"),
            avg("positive").alias("positive"),
            avg("negative").alias("negative"),
            (F.max("n_comments") / F.sum("n_comments")).alias("top_author_share"),
        )
    )
