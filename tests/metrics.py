"""Helpers for reading Spark SQL metrics from an executed plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Collect the DataFrame and return the number of rows written by each shuffle in its plan."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    shuffles = [node for node in nodes if node.nodeName() == "Exchange"]
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))
