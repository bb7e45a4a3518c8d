"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Add to each directed link ``a -> b`` the lowest node among ``a`` and all its neighbours."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(lowest, "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _lowest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    seen = _lowest_neighbour(down)
    return seen.select(F.col("b").alias("a"), F.col("low").alias("b")).union(seen.select("a", F.col("low").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a`` and ``b``, one type) with the lowest node of their component.

    Returns ``node`` and ``component``, one row per node that has a link to
    another node.  Each round contracts every neighbourhood towards its lowest
    node (large star, then small star) and ends when all components are
    stars, after a number of rounds that grows with the logarithm of the
    longest chain.  Only a row count and a checksum reach the Spark driver.
    Links to oneself, repeated links and null ends are ignored.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    state = _state(links)
    while True:
        links = _small_star(_large_star(links).where("a <> b").distinct()).where("a <> b").distinct().checkpoint()
        after = _state(links)
        if after == state:
            break
        state = after
    lows = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(lows)
