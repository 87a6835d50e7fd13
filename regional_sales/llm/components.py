"""Connected components of a graph too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Add to each edge (a, b) the smallest node beside `a`, or `a` itself."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    return edges.join(smallest, "a")


def components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """(node, root) for every node of an edge; the root is the component's smallest node.

    Every pass ties larger neighbours, then smaller ones, to the smallest
    node beside them, which keeps components whole and ends in stars. Each
    pass is written to shared storage. Popular nodes are joined, never
    gathered, so Spark can split them.
    """
    edges = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where(
        "a <> b").distinct()
    edges = written(edges, "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = smallest_neighbours(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = smallest_neighbours(larger.distinct())
        edges = written(tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            tied.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
