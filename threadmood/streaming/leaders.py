"""Incremental top-k title rankings that avoid re-ranking all titles when their counts change.

Each ranking stores more titles than it returns and ends in a cutoff row, marked by `fence`: a
snapshot of the highest-ranked title ever evicted. No title outside the ranking can outrank the
cutoff, so the stored rows and the titles changed by a batch are enough to rank everything above
it. A full recomputation is needed only when fewer than k titles remain above the cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from threadmood.operators.ranking import top_k_per_group
from threadmood.operators.stories import rates_by_polarity
from threadmood.plans.keyed_table import KeyedTable
from threadmood.sources.files import create_small_dataframe

SPARE_PLACES = 500
_SCHEMA = "polarity string, title string, n_comments bigint, rate double, fence boolean, place int"


class TitleLeaderboard:
    """Maintains the top `size` titles per polarity from `counts_table`, ranked by `order_by`."""

    def __init__(
        self,
        folder: str,
        counts_table: KeyedTable,
        order_by: Sequence[Column],
        size: int,
        min_comments: int,
    ):
        self._lists = KeyedTable(counts_table.spark, folder, schema=_SCHEMA)
        self._tallies = counts_table
        self._order = order_by
        self._size = size
        self._min_comments = min_comments

    def read(self) -> DataFrame:
        top_df = self._lists.read().filter(col("place") <= self._size)
        return top_df.select("polarity", "place", "title", "n_comments", "rate")

    def update(self, tag: str) -> None:
        """Apply the count changes committed under `tag`, unless they were already applied."""
        if tag in self._lists.tags:
            return
        changed_df = self._tallies.changes(tag)
        leaderboard_df = self._lists.read().drop("place")
        is_stale = (
            leaderboard_df["title"].eqNullSafe(changed_df["title"])
            & ~leaderboard_df["fence"]
        )
        rows = self._rank(
            leaderboard_df.join(changed_df, is_stale, "left_anti").union(
                self._entries(changed_df)
            )
        )
        if any(row.fence and row.place <= self._size for row in rows):
            rows = self._rank(self._entries(self._tallies.read()))
        self._lists.replace(
            create_small_dataframe(self._lists.spark, rows, _SCHEMA).coalesce(1), tag
        )

    def _entries(self, counts_df: DataFrame) -> DataFrame:
        rates_df = rates_by_polarity(counts_df, self._min_comments)
        return rates_df.select(
            "polarity", "title", "n_comments", "rate", lit(False).alias("fence")
        )

    def _rank(self, entries_df: DataFrame) -> list:
        capacity = self._size + SPARE_PLACES
        ranked_df = top_k_per_group(
            entries_df, ["polarity"], [*self._order, "fence"], capacity + 1
        )
        with_cutoff_df = ranked_df.withColumn(
            "fence", col("fence") | (col("place") > capacity)
        )
        cutoff_rank = F.min(when(col("fence"), col("place"))).over(
            Window.partitionBy("polarity")
        )
        flagged_df = with_cutoff_df.withColumn(
            "certain", col("place") <= coalesce(cutoff_rank, "place")
        )
        return flagged_df.filter("certain").drop("certain").collect()
