"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of every node (those above it, or those below and itself) on the least one."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    hung = links.join(least, "a")
    if larger_only:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """For ``links`` of nodes ``a`` and ``b``, return every linked ``node`` with its ``root``.

    The root is the component's least node.  Rounds of hanging larger, then
    smaller neighbours on the least one turn each component into a star; their
    number grows with the logarithm of its size.  Each round is stored, so lost
    executors never repeat earlier ones.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    links = stored(links.where("a != b").select(high, low).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            break
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, True).where("a != b").distinct()
        links = stored(_hang(large.where("a > b"), False).where("a != b").distinct(), "links")
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
