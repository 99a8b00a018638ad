"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.session import remove_dir, run_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect the larger (or the not larger) neighbours of every node to its smallest one."""
    if larger:
        near = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = near.join(least, "a")
    if larger:
        moved = linked.where("b > a").select("b", "least")
    else:
        moved = linked.select("b", "least").union(least.select("a", "least"))
    return moved.toDF("a", "b").where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for nodes with an edge to another node.

    ``edges`` holds two columns of comparable, non-null node ids. Alternating
    large and small stars shrink every component to a star around its smallest
    node in about log(size) rounds; each round is grouped minima and joins, so
    a node with very many edges is combined before the shuffle. Returns node
    and component.
    """
    spark, before = edges.sparkSession, None
    path = run_dir(spark, "edges")
    edges = stored(edges.toDF("a", "b").where("a != b").distinct(), path)
    while True:
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before or not sums[0]:
            return edges.toDF("node", "component")
        before = sums
        replaced, path = path, run_dir(spark, "edges")
        edges = stored(_stars(_stars(edges, True), False), path)
        remove_dir(spark, replaced)
