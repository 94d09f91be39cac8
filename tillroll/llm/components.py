"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has the long columns ``a`` and ``b``.  Returns ``id`` and
    ``component`` for every id in a link between different ids.  Neighbours
    are re-hung onto the smallest id they can see until every component is a
    star; the number of passes grows with the logarithm of the longest chain.
    A hub with many neighbours is reduced map side and joined, never gathered.
    """
    edges = staged(_clean(links), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
                edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
            )
        before = state
        edges = staged(_hang_smaller(_hang_larger(edges)), "links")


def _clean(links: DataFrame) -> DataFrame:
    """Each link once, its smaller end first."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around that node."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _clean(both.where("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return _clean(moved.unionByName(least.select(F.col("m").alias("a"), "b")))
