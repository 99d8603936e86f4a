"""Shuffle metrics from a query's executed plan."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def shuffled_bytes(rows: DataFrame) -> int:
    """Return the total shuffle bytes written when ``rows`` was collected."""
    nodes = _walk_plan_nodes(rows._jdf.queryExecution().executedPlan())
    return sum(
        node.longMetric("shuffleBytesWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


def _walk_plan_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan_nodes(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan_nodes(plan.children().apply(i))
