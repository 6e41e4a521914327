"""Helpers for inspecting executed physical plans and their shuffle and broadcast metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))


def _get_exchange_metrics(
    df: DataFrame, node_name: str, metric_name: str
) -> list[tuple[list[str], int]]:
    df.collect()
    return [
        (list(node.schema().fieldNames()), node.metrics().apply(metric_name).value())
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == node_name
    ]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and return the total rows written by shuffles that include `column`."""
    shuffles = _get_exchange_metrics(df, "Exchange", "shuffleRecordsWritten")
    return sum(count for columns, count in shuffles if column in columns)


def count_broadcast_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows broadcast."""
    return sum(
        count
        for _, count in _get_exchange_metrics(df, "BroadcastExchange", "numOutputRows")
    )


def get_latest_plans(spark: SparkSession, count: int) -> list[str]:
    """Return the physical plans of the session's last `count` queries and writes."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(count)
    )
    return [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
