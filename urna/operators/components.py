"""Connected components of a link table, by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urna.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links(src, dst)``.

    Each pass ties all larger neighbours of a node, and the node itself, to its
    smallest neighbour, first seen from both ends of a link and then only from
    the larger end. Links turn into stars around the smallest nodes in about
    log(n) passes. Every pass is an aggregation and a join whose hot keys
    adaptive execution can split; each is written under the checkpoint
    directory, so a lost executor costs one pass.
    """
    edges = checkpointed(links.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to"))
                         .filter("node > to").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        edges_large = _tie_to_smallest(both, larger_only=True)
        edges = checkpointed(_tie_to_smallest(edges_large, larger_only=False), "links")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return edges.select("node", F.col("to").alias("component")) \
        .unionByName(edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def _tie_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links from each node's neighbours to the smallest node around it."""
    low = edges.groupBy("node").agg(F.min("to").alias("low")) \
        .withColumn("low", F.least("node", "low"))
    joined = edges.join(low, "node")
    if larger_only:
        tied = joined.filter("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
    else:
        tied = joined.select(F.col("to").alias("node"), F.col("low").alias("to")) \
            .unionByName(low.select("node", F.col("low").alias("to")))
    return tied.filter("node > to").distinct()
