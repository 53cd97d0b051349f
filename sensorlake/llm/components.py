"""Connected components of a graph whose edges may not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (a, b: long) the smallest node that it can reach.

    Returns ``node`` and ``component``, without nodes whose only edges are
    loops. Each round hangs every node's larger neighbours, then its smaller
    ones, on the smallest neighbour, so that the graph becomes a set of stars
    in about as many rounds as the logarithm of its longest path. A round is
    two groupings that combine before the shuffle and two joins. What the
    groupings find is written to the shared folder before it is joined, as are
    the edges: only then does Spark split the join for a node with very many
    edges. So no node's neighbours are ever gathered in one place.
    """
    edges = stored(edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "smallest")
        hung = stored(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")), "hung")
        # Here every edge runs from a larger node (a) to a smaller one (b).
        lowest = stored(hung.groupBy("a").agg(F.min("b").alias("m")), "lowest")
        stars = hung.join(lowest, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(stars.select("e.*").where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
