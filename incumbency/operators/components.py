"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incumbency.session import materialize


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Point neighbours at the smallest node around each node.

    ``links`` are (u, v) with v < u. The large star moves the larger neighbours of a node, the
    small star its smaller ones. Only minima are aggregated, so a node with very many links
    never gathers them in one place; the join back is split where a node is hot.
    """
    around = links if small else links.unionByName(links.select(F.col("v").alias("u"),
                                                                F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("n"), F.least("m", "u").alias("m"))
    moved = around.join(least, F.col("u") == F.col("n"))
    if small:
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select(F.col("n").alias("u"), F.col("m").alias("v")))
    else:
        out = moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.filter("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); component is the smallest node.

    Nodes may be numbers or texts; texts compare in binary order. The number of passes grows with
    the logarithm of the longest chain of links. Each pass is stored, so a lost executor costs one
    pass at most. Self-links are ignored.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .filter("u != v").distinct())
    while True:
        # done when every node that is pointed at is a root and each node has one root
        roots = links.select(F.col("v").alias("r")).distinct()
        nested = links.join(roots, F.col("u") == F.col("r"), "left_semi").limit(1)
        forked = links.groupBy("u").count().filter("count > 1").select("u").limit(1)
        if nested.select("u").unionByName(forked).isEmpty():
            break
        links = materialize(_stars(_stars(links, small=False), small=True))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
