"""Connected components of a graph held in a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes but the smallest ones.

    ``links`` has two columns of node ids. Each round points every node at its
    smallest neighbour, follows these pointers to their ends, and replaces the
    ends of all links by what they lead to. Links within one component vanish;
    those left join at least two components each, so the number of rounds grows
    with the logarithm of the graph's size.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    found = None
    while True:
        pointers = roots(work.save(
            links.union(links.select("b", "a")).groupBy(F.col("a").alias("node"))
                 .agg(F.min("b").alias("component")).where("component < node"), "pointers"), work)
        found = pointers if found is None else work.save(follow(found, "component", pointers).union(pointers), "found")
        links = work.save(follow(follow(links, "a", pointers), "b", pointers).where("a != b"), "links-left")
        if links.isEmpty():
            return found


def follow(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """``df`` with the nodes in ``column`` replaced by what they point at, if anything."""
    to = pointers.select(F.col("node").alias("_from"), F.col("component").alias("_to"))
    return df.join(to, F.col(column) == F.col("_from"), "left").select(
        *[F.coalesce("_to", c).alias(c) if c == column else c for c in df.columns])


def roots(pointers: DataFrame, work: Workspace) -> DataFrame:
    """Pointers to the end of each chain; every pass halves the chains' lengths."""
    while not pointers.join(pointers.select(F.col("node").alias("component")), "component", "left_semi").isEmpty():
        pointers = work.save(follow(pointers, "component", pointers), "pointers")
    return pointers
