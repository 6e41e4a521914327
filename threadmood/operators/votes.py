"""Statistics relating vote scores to sentiment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, sqrt, try_divide, when

from threadmood.functions.polarity import POLARITIES, unpivot_polarities
from threadmood.operators.ranking import add_running_totals
from threadmood.operators.skew import join_skewed
from threadmood.operators.tallies import COUNT_COLUMNS, merge_tallies
from threadmood.sources.files import create_small_dataframe
from threadmood.sources.scratch import materialize

SCORE_COLUMNS = ("comment_score", "submission_score")
PERCENTILES = (5, 25, 50, 75, 95, 99)


def compute_score_correlations(tallies: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations of each score with each sentiment flag.

    Takes tallies grouped by both scores. Exact average ranks come from the cumulative count over
    distinct scores, which avoids sorting individual comments. A binary flag needs no ranking: its
    ranks are a linear function of its value, so they give the same correlation.
    """
    scores = tallies.unpivot(
        list(COUNT_COLUMNS), list(SCORE_COLUMNS), "score_kind", "score"
    ).dropna()
    histogram = materialize(
        merge_tallies(scores, "score_kind", "score"), "score-histogram"
    )
    n = col("n_comments")
    score = col("score").cast("double")
    totals = histogram.groupBy("score_kind").agg(
        F.sum(n).alias("total"), (F.sum(n * score) / F.sum(n)).alias("mean")
    )
    cumulative = add_running_totals(
        histogram, ["score_kind"], "score", {"n_so_far": "n_comments"}
    )
    centred = join_skewed(cumulative, totals, "score_kind", left_keys=histogram).select(
        "score_kind",
        n,
        (score - col("mean")).alias("score"),
        (col("n_so_far") - (n + col("total")) / 2).alias("rank"),
        unpivot_polarities(flagged=("n_pos", "n_neg")),
    )
    correlations = centred.groupBy("score_kind", "polarity").agg(
        F.sum(n).alias("n_comments"),
        _flag_correlation(col("score")).alias("pearson"),
        _flag_correlation(col("rank")).alias("spearman"),
    )
    pairs = [(kind, polarity) for kind in SCORE_COLUMNS for polarity in POLARITIES]
    pairs_df = create_small_dataframe(
        tallies.sparkSession, pairs, "score_kind string, polarity string"
    )
    return pairs_df.join(correlations, pairs_df.columns, "left").fillna(
        0, ["n_comments"]
    )


def _flag_correlation(centred: Column) -> Column:
    n, flagged = col("n_comments"), col("flagged")
    flag_sum_of_squares = F.sum(flagged) * (1 - F.sum(flagged) / F.sum(n))
    denominator = sqrt(F.sum(n * centred * centred) * flag_sum_of_squares)
    return when(count("*") > 1, try_divide(F.sum(flagged * centred), denominator))


def compute_score_percentiles(
    tallies: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute `comment_score` percentiles for each combination of sentiment flags.

    Takes tallies grouped by `pos`, `neg` and `comment_score`. Scores have such low cardinality that
    a histogram shuffles less data than quantile sketches, and it gives the exact nearest rank.
    """
    flag_columns = ["pos", "neg"]
    histogram = materialize(tallies.dropna(subset="comment_score"), "score-histogram")
    totals = histogram.groupBy(*flag_columns).agg(F.sum("n_comments").alias("total"))
    cumulative = add_running_totals(
        histogram, flag_columns, "comment_score", {"last_rank": "n_comments"}
    )
    last_rank = col("last_rank")
    target_rank = ceil(col("total") * col("pct") / 100)
    return (
        join_skewed(cumulative, totals, flag_columns, left_keys=histogram)
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter(target_rank.between(last_rank - col("n_comments") + 1, last_rank))
        .select(*flag_columns, "pct", col("total").alias("n_comments"), "comment_score")
    )
