"""Connected components of a link table by alternating star contractions.

Every step is a map-side combined minimum per node and an equality join, so a node linked
to a third of all others is only a large join key, which adaptive execution splits.  The
table of links is written after each round; it never grows beyond its first size by more
than one link per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each pair ``(u, v)`` with ``m``, the least of ``u`` and all its partners."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Larger partners of every node are moved to its least partner."""
    both = links.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
                        .alias("e")).select("e.u", "e.v")
    return _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller partners are moved to the least of them."""
    moved = _to_least(links)
    return moved.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)``: the least node it can reach.

    Node ids are longs; links may repeat and run either way; null ends and self-links are
    ignored.  An empty link table gives no rows.
    """
    current = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                     .distinct(), "links")
    before = None
    while True:
        current = stored(_small_star(_large_star(current)).where("u <> v").distinct(), "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
