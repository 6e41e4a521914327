"""Sentiment polarity helpers. The pos and neg flags are independent: both or neither can be set."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, exp, get, inline, lit, nanvl, struct

from threadmood.functions import ColumnOrName, as_column

POLARITIES = ("pos", "neg")


@dataclass(frozen=True)
class Cutoffs:
    """Probability thresholds that a text must exceed to be flagged."""

    pos: float = 0.2
    neg: float = 0.25


def unpivot_polarities(**pairs: tuple[ColumnOrName, ColumnOrName]) -> Column:
    """Unpivot (pos, neg) column pairs into two rows, with `polarity` and one column per pair."""
    rows = [
        struct(
            lit(polarity).alias("polarity"),
            *(as_column(pair[i]).alias(name) for name, pair in pairs.items()),
        )
        for i, polarity in enumerate(POLARITIES)
    ]
    return inline(array(*rows))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def above_cutoff(probability: ColumnOrName, cutoff: float) -> Column:
    """Return 1 if the probability exceeds the cutoff, else 0. NaN gives 0 and nulls propagate."""
    return (nanvl(probability, lit(cutoff)) > cutoff).cast("int")


def sentiment_category(pos: ColumnOrName = "pos", neg: ColumnOrName = "neg") -> Column:
    """Map the two flags to `neither`, `pos`, `neg` or `both`; null if either flag is null."""
    return get(
        lit(["neither", "pos", "neg", "both"]), as_column(pos) + 2 * as_column(neg)
    )
