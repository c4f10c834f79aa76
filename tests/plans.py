"""Looks into physical plans, for tests on how often rows move."""

from contextlib import contextmanager


def _nodes(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.initialPlan()
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def node_names(df) -> list[str]:
    """The operators of the plan of ``df`` as Spark starts it."""
    return [n.nodeName() for n in _nodes(df._jdf.queryExecution().executedPlan())]


def moves(df, column: str) -> int:
    """How many exchanges of the plan carry ``column``."""
    found = 0
    for node in _nodes(df._jdf.queryExecution().executedPlan()):
        if node.nodeName() == "Exchange":
            output = node.output()
            found += any(output.apply(i).name() == column for i in range(output.size()))
    return found


@contextmanager
def large_tables(spark):
    """Plans joins as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)
