"""Top-k by count with ties kept, without a global sort of all groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(counts: DataFrame, count_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows with a strictly greater count) is at most ``k``.

    Only the ``k`` largest distinct counts can carry such ranks.  Spark finds
    them with a bounded per-task top-k (``orderBy().limit(k)``), so neither the
    groups nor their counts are ever sorted in one task.  The at most ``k``
    thresholds are then broadcast back to the counts.
    """
    freq = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_ties"))
    top = freq.orderBy(F.col(count_col).desc()).limit(k)
    greater = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = top.select(
        count_col, (F.lit(1) + F.coalesce(F.sum("_ties").over(greater), F.lit(0))).cast("int").alias(rank_col)
    ).where(F.col(rank_col) <= k)
    return counts.join(F.broadcast(ranks), count_col)
