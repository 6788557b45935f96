"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesync.llm.storage import stored


def _hang_on_least(arcs: DataFrame) -> DataFrame:
    """Give each arc (u, v) the least vertex ``m`` among u and everything u points to.

    The minima are stored first: Spark splits the arcs of a vertex with very many only if nothing but a shuffle stands
    between the join and its tables.
    """
    least = arcs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return arcs.join(stored(least, "least"), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (u, v: long) with the least vertex it can reach: rows (vertex, root).

    Each round hangs neighbours on the least vertex around them, first the larger ones, then the smaller ones, until
    every component is a star. Minima combine before the shuffle, no neighbour list is ever gathered, and each round is
    a table in the shared folder. Loops and repeated edges are allowed; rows with a null end are ignored.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = stored(edges.where("u != v").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = _hang_on_least(stored(large, "larger"))
        small = hung.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u != v").distinct(), "edges")
        # Stars no longer change; a count and an order-free checksum of the edges tell without comparing them.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("vertex"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("vertex"), F.col("v").alias("root")).distinct())
        before = now
