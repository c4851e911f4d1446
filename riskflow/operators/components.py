"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) edges; a component is named by its smallest node.

    Large-star and small-star steps alternate: each node passes its smallest neighbour on to
    its larger neighbours, then to its smaller ones. Long chains shrink by a constant factor a
    round, so the rounds grow with the logarithm of a component's diameter. Self-loops and
    repeated edges are allowed; edges with a null end are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.toDF("a", "b").where("a is not null and b is not null")
    nodes = edges.select("a").union(edges.select("b")).distinct().checkpoint()
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    print_of = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, after = None, print_of(now)
    while after != before:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = small.union(least.toDF("a", "b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
        before, after = after, print_of(now)
    return nodes.toDF("node").join(now.toDF("node", "component"), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
