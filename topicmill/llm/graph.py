"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import write_scratch


def _to_smallest(links: DataFrame, upwards: bool) -> DataFrame:
    """Re-link each node's neighbours to the smallest of them.

    ``upwards`` re-links the larger neighbours of every node, otherwise the
    smaller ones and the node itself.  The minimum is taken before rows move,
    so a node with very many links costs no more than its share.
    """
    both = links.union(links.select("b", "a")) if upwards else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    near = both.join(smallest, "a")
    if upwards:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of links (a, b).

    Alternates between the two re-linking steps until the links no longer
    change, which takes a number of rounds that grows with the logarithm of the
    longest path.  Every round is written to the shared scratch folder.  Links with
    a null end, and of a node to itself, are ignored; nodes without others are left out.
    """
    one, two = links.columns[:2]
    links = links.select(F.col(one).alias("a"), F.col(two).alias("b")).where("a <> b")
    seen = None
    while True:
        links = write_scratch(_to_smallest(_to_smallest(links, True), False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = now
