"""Definitions of the seven sentiment reports and their CSV output."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from threadmood.operators.comments import filter_by_state_flair
from threadmood.operators.tallies import Grouping, select_grouping, counts_to_rates
from threadmood.sources.files import read_csv, write_single_csv

_COLUMN_TYPES = {
    "date": "date",
    "week": "date",
    "month": "string",
    "state": "string",
    "title": "string",
    "submission_score": "bigint",
    "comment_score": "bigint",
    "total_rows": "bigint",
    "positive_rows": "bigint",
    "negative_rows": "bigint",
    "positive": "double",
    "negative": "double",
    "percentage": "double",
}


@dataclass(frozen=True)
class Report:
    """Positive and negative rates grouped by `by`. `header` maps column names to CSV headers."""

    name: str
    by: tuple[str, ...]
    header: Mapping[str, str]

    @property
    def grouping(self) -> Grouping:
        """The grouping keys. `state` is derived from the author flair after aggregation."""
        return tuple("author_flair_text" if key == "state" else key for key in self.by)

    def from_tallies(self, tallies: DataFrame) -> DataFrame:
        """Build the report from tallies with one row per value of `by`."""
        return counts_to_rates(tallies).select(*self.header)

    def order(self) -> list[Column]:
        return [asc_nulls_last(next(iter(self.header)))]

    def write(self, tallies: DataFrame, path: str) -> None:
        """Write the report as a directory containing a single CSV file."""
        write_single_csv(self.from_tallies(tallies), path, self.order(), self.header)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all CSV files in the directory, using the output schema of `from_tallies`."""
        schema = ", ".join(
            f"`{heading}` {_COLUMN_TYPES[name]}"
            for name, heading in self.header.items()
        )
        return read_csv(spark, path, schema).toDF(*self.header)


@dataclass(frozen=True)
class OverallReport(Report):
    """A single-row summary with total, positive and negative row counts and both rates."""

    def from_tallies(self, tallies: DataFrame) -> DataFrame:
        count_cols = {
            "total_rows": "n_comments",
            "positive_rows": "n_pos",
            "negative_rows": "n_neg",
        }
        return super().from_tallies(
            tallies.withColumns({k: col(v) for k, v in count_cols.items()})
        )


@dataclass(frozen=True)
class TopTitlesReport(Report):
    """The top `size` titles by `rate`. Ties are broken by title, ascending with nulls last."""

    rate: str
    size: int = 10
    min_comments: int = 1

    def from_tallies(self, tallies: DataFrame) -> DataFrame:
        titles = counts_to_rates(tallies.filter(col("n_comments") >= self.min_comments))
        ranked = titles.select("title", col(self.rate).alias("percentage")).orderBy(
            *self.order()
        )
        return ranked.limit(self.size)

    def order(self) -> list[Column]:
        return [desc("percentage"), asc_nulls_last("title")]


def make_rate_report(name: str, key: str) -> Report:
    """Create a report of positive and negative rates grouped by `key`."""
    return Report(
        name, (key,), {key: key, "positive": "Positive", "negative": "Negative"}
    )


OVERALL = OverallReport(
    "percentage_value",
    (),
    {
        "total_rows": "Total Rows",
        "positive_rows": "Positive Rows",
        "negative_rows": "Negative Rows",
        "positive": "Percentage of Positive Comments",
        "negative": "Percentage of Negative Comments",
    },
)
BY_DAY = make_rate_report("time_data", "date")
BY_STATE = make_rate_report("state_data", "state")
BY_SUBMISSION_SCORE = make_rate_report("submission_score", "submission_score")
BY_COMMENT_SCORE = make_rate_report("comment_score", "comment_score")
TOP_POSITIVE = TopTitlesReport(
    "top_positive",
    ("title",),
    {"title": "title", "percentage": "Percentage"},
    rate="positive",
)
TOP_NEGATIVE = replace(TOP_POSITIVE, name="top_negative", rate="negative")

REPORTS = (
    OVERALL,
    BY_DAY,
    BY_STATE,
    BY_SUBMISSION_SCORE,
    BY_COMMENT_SCORE,
    TOP_POSITIVE,
    TOP_NEGATIVE,
)


def get_required_groupings(reports: Iterable[Report]) -> list[Grouping]:
    """Return the distinct grouping sets that the reports require."""
    return sorted({report.grouping for report in reports})


def get_report_tallies(
    report: Report, shared_tallies: DataFrame, states: DataFrame | None
) -> DataFrame:
    """Extract one report's tallies from a `tally_groupings` result shared by several reports."""
    tallies = select_grouping(shared_tallies, report.grouping)
    return filter_by_state_flair(tallies, states) if "state" in report.by else tallies


def read_all_reports(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read and union all `REPORTS`. `paths` maps each report name to its location.

    `report` is the report name and `item` is the grouping key cast to a string. Top-titles reports
    populate only their own polarity's rate, and only the overall report populates `total_rows`.
    """
    report_dfs = []
    for report in REPORTS:
        df = report.read(spark, paths[report.name]).withColumn(
            "report", lit(report.name)
        )
        if report.by:
            df = df.withColumn("item", col(report.by[0]).cast("string"))
        if isinstance(report, TopTitlesReport):
            df = df.withColumnRenamed("percentage", report.rate)
        report_dfs.append(df)
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), report_dfs
    )
    return combined.select("report", "item", "positive", "negative", "total_rows")
