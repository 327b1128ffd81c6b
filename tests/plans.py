"""Helpers for reading execution metrics from a DataFrame's physical plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, column: str) -> list[int]:
    """Execute ``df`` and return the row count of each shuffle that includes ``column``."""
    df.collect()
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
    ]


def count_scanned_rows(df: DataFrame, column: str) -> list[int]:
    """Execute ``df`` and return the row count of each Parquet scan that reads ``column``."""
    df.collect()
    return [
        node.metrics().apply("numOutputRows").value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith("Scan parquet")
        and column in list(node.schema().fieldNames())
    ]


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
