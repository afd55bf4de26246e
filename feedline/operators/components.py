"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.sinks.tables import save_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every linked node but the roots.

    ``links`` has two long columns ``a`` and ``b``.  Each round hangs larger
    neighbours on the smallest one, then smaller neighbours likewise, until
    nothing moves; that takes about as many rounds as the logarithm of the
    longest path.  Neighbourhoods are only ever aggregated, never gathered.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges, seen = save_table(ordered.distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            return edges
        seen = tuple(state)
        both = edges.select(F.col("node").alias("u"), F.col("root").alias("v")).unionAll(edges.select("root", "node"))
        # Saved, so that both sides of the join are plain shuffles and Spark can split the neighbours of a large node.
        lowest = save_table(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "lowest")
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        moved = large.join(least, "node").select(F.col("root").alias("node"), F.col("m").alias("root")).where("node <> root")
        edges = save_table(moved.unionAll(least).distinct(), "links")
