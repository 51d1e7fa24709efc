"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strewnfield.session import require_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Components of ``a, b`` links between long node numbers: ``node, component``.

    The component is its smallest node. Only linked nodes are returned; links
    from a node to itself do not count. Links are redrawn towards ever smaller
    neighbours (large star, small star) until every node points at its
    component's smallest, which takes a number of steps that grows with the
    logarithm of the longest chain. No node's links meet in one task: minima are
    combined before the shuffle, and joins on busy nodes can be split.
    """
    require_checkpoint_dir(links.sparkSession)
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct().checkpoint()
    seen = None
    while (state := _state(links)) != seen:
        seen = state
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Changes whenever the links do."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed % (1 << 30))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", F.col("least").alias("b"))).distinct()
