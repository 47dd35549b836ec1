"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warbler.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b`` of one orderable type. Large-star and small-star
    steps alternate: each hangs a node's neighbours below the smallest of them, until every
    component is a star around its smallest node. That takes a number of rounds that grows with
    the logarithm of a component's size. Minima are aggregated before the shuffle and attached
    by a join whose large partitions Spark can split, so a node with very many neighbours does
    not end up in one task. A null end or a link of a node to itself joins nothing. Every round
    is a written table; only whether any node is unfinished comes to the driver.
    """
    stars = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while not _unfinished(stars).isEmpty():
        both = stars.union(stars.select("b", "a"))
        stars = _hang(both, both.where("b > a"))
        stars = _hang(stars, stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )


def _hang(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link ``b`` of each row of ``moved`` to the smallest neighbour of ``a`` or ``a`` itself,
    and ``a`` to its smallest neighbour."""
    least = written(
        neighbours.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")),
        "least-neighbours",
    )
    hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    hung = hung.union(least.select("a", "least"))
    return written(hung.where("a <> b").distinct(), "links")


def _unfinished(links: DataFrame) -> DataFrame:
    """Nodes that hang below several nodes, or below one that hangs itself."""
    torn = links.groupBy("a").agg(F.min("b").alias("b"), F.max("b").alias("last")).where("b <> last")
    chained = links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
    return torn.select("a").union(chained.select("a"))
