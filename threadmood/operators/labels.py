"""Build training examples from manual labels and measure inter-rater agreement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, when

from threadmood.functions import ColumnOrName, as_column
from threadmood.operators.sieve import BloomFilter
from threadmood.operators.skew import join_skewed
from threadmood.sources.sizes import can_broadcast

POSITIVE_LABEL = "1"
NEUTRAL_LABEL = "0"
NEGATIVE_LABEL = "-1"
CLASSES = ("pos", "neg", "neither")
TARGET_COLUMNS = {"pos": "positive", "neg": "negative"}


def label_class(label: ColumnOrName = "label_text") -> Column:
    """Map a label to one of `CLASSES` by string match, so `1.0`, `+1` and null are `neither`."""
    is_positive, is_negative = (
        as_column(label) == value for value in (POSITIVE_LABEL, NEGATIVE_LABEL)
    )
    return when(is_positive, "pos").when(is_negative, "neg").otherwise("neither")


def with_targets(labels: DataFrame) -> DataFrame:
    """Add the binary training targets `positive` and `negative`."""
    return labels.withColumns(
        {
            target: (label_class() == polarity).cast("int")
            for polarity, target in TARGET_COLUMNS.items()
        }
    )


def build_labelled_examples(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Join comments that have a body to their ratings and add both targets.

    Each comment-rating pair is one example, so conflicting and duplicate ratings are retained.
    """
    ratings = labels.select(col("input_id").alias("id"), "label_text")
    with_body = comments.filter(col("body").isNotNull())
    if not can_broadcast(ratings):
        with_body = BloomFilter(ratings.select("id")).passed(with_body)
    examples = join_skewed(with_body, ratings, "id", left_keys=comments)
    if can_broadcast(ratings):
        # A broadcast join keeps the comments' partitioning, leaving many sparse partitions and all
        # examples of a heavily rated comment in a single one. Repartition to rebalance.
        examples = examples.repartition(
            comments.sparkSession.sparkContext.defaultParallelism
        )
    return with_targets(examples)


def label_agreement(labels: DataFrame) -> DataFrame:
    """Compute vote counts, majority class and pairwise agreement for ids with multiple ratings.

    Pair counts are derived from the vote counts, n(n-1) per class, without enumerating the pairs.
    """
    vote_counts = (
        labels.filter(col("input_id").isNotNull())
        .groupBy("input_id")
        .agg(*(count_if(label_class() == name).alias(f"n_{name}") for name in CLASSES))
    )
    pos, neg, neither = (col(f"n_{name}") for name in CLASSES)
    total = pos + neg + neither
    majority = (
        when(pos > greatest(neg, neither), "pos")
        .when(neg > greatest(pos, neither), "neg")
        .when(neither > greatest(pos, neg), "neither")
    )
    agreement = (
        _count_ordered_pairs(pos)
        + _count_ordered_pairs(neg)
        + _count_ordered_pairs(neither)
    ) / _count_ordered_pairs(total)
    return vote_counts.filter(total >= 2).withColumns(
        {"majority": majority, "agreement": agreement}
    )


def _count_ordered_pairs(count: Column) -> Column:
    return count * (count - 1.0)
