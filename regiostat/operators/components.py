"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``) that isn't its own component.

    Every id is tied to the smallest of its neighbours, larger ones first and
    smaller ones next, until nothing changes; that takes a number of steps
    logarithmic in the graph's width.  No id's neighbours are gathered in one row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = links.select(high.alias("v"), low.alias("u")).filter("v != u").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == before:
            return edges.select(F.col("v").alias("id"), F.col("u").alias("component"))
        before = state
        both = edges.select(F.col("v").alias("x"), F.col("u").alias("y")).union(edges.select("u", "v"))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = both.filter("y > x").join(least, "x").select(F.col("y").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        moved = large.join(least, "v").filter("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = moved.union(least).distinct().checkpoint()
