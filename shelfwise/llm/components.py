"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written below the shared checkpoint folder and read back.

    It cuts the plan there: later steps do not compute `df` again, and they
    still find it when executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns a and b, long);
    the component is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Both are a
    minimum per node (combined before the shuffle) and a join, so a node
    with very many neighbours is not gathered anywhere. The number of rounds
    grows with the logarithm of the longest path. Edges with a null end, loops and
    repeated edges have no effect; no edges give no rows.
    """
    edges = stored(_tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a IS NOT NULL AND b IS NOT NULL")), "edges")
    before = None
    while True:
        edges = stored(_tidy(_to_smaller(_tidy(_to_larger(edges)))), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()


def _to_larger(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
