"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.session import shared_folder


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of the edges (``a``, ``b``) but the roots.

    Repeats two steps until nothing changes. First each node links its larger
    neighbours to the smallest node next to it, then its smaller ones. The
    number of rounds grows with the logarithm of the longest path. Each round is
    written to the shared checkpoint folder. Edges that hold a null, or join a
    node to itself, say nothing.
    """
    shared_folder(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while state != (state := _state(links)):
        links = _link_smaller(_link_larger(links)).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(low.select("a", F.col("low").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
