"""Per-group percentiles that never gather a whole group into one task.

``exact_percentiles`` computes nearest-rank percentiles (the smallest value
with at least p% of the group's values at or below it) with a distributed
prefix sum:

1. count equal values per (group, value) with map-side combining, and
   checkpoint those counts into the shared folder;
2. range-partition those counts by (group, value), so a hot group spreads
   over many tasks;
3. number each partition's slice of a group locally and add the totals of
   the slices before it (one small row per partition and group);
4. keep the value whose cumulative count first reaches each target rank.

``approx_percentiles`` uses Spark's mergeable quantile sketch, whose size is
fixed by its accuracy, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.session import ensure_checkpoint_dir


def _name(p: float) -> str:
    return "p" + (str(int(p)) if float(p).is_integer() else str(p).replace(".", "_"))


def exact_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    percents: Sequence[float],
    *,
    names: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Nearest-rank percentiles of ``value`` per ``group``, plus ``n`` (row count).

    Null values are ignored.  Output: ``group, n, <one column per percent>``.
    """
    names = list(names) if names else [_name(p) for p in percents]
    spark = df.sparkSession
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    # Range partitioning samples its input in a separate pass; checkpointing
    # the per-value counts keeps that pass from recomputing everything upstream.
    grouped = (
        df.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .checkpoint()
    )
    # Saved, so that every use below sees the same slices.
    counts = grouped.repartitionByRange(nparts, group, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    # Running count inside each (partition, group) slice; a slice is bounded
    # by the partition size, so this window never holds a whole hot group.
    local = Window.partitionBy("_part", group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = counts.withColumn("_local", F.sum("_cnt").over(local))
    slices = counts.groupBy("_part", group).agg(F.sum("_cnt").alias("_slice"))
    # Offsets of each slice within its group: at most one row per partition
    # per group, so this window is small whatever the data size.
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(group)
    slices = slices.select(
        "_part",
        group,
        F.coalesce(F.sum("_slice").over(before), F.lit(0)).alias("_offset"),
        F.sum("_slice").over(whole).alias("n"),
    )
    ranked = counts.join(slices, ["_part", group]).withColumn(
        "_cum", F.col("_offset") + F.col("_local")
    )
    picks = []
    for p, nm in zip(percents, names):
        target = F.greatest(F.ceil(F.col("n") * F.lit(float(p)) / F.lit(100.0)), F.lit(1))
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_cnt") < target)
        picks.append(F.max(F.when(hit, F.col(value))).alias(nm))
    return ranked.groupBy(group).agg(F.first("n").alias("n"), *picks)


def approx_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    percents: Sequence[float],
    *,
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles per group with rank error about 1/accuracy.

    Each result is a value that occurs in the group.  Output:
    ``group, n, <one column per percent>``.
    """
    names = list(names) if names else [_name(p) for p in percents]
    fractions = F.array(*[F.lit(float(p) / 100.0) for p in percents])
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, fractions, accuracy).alias("_q"),
    )
    return agg.select(group, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
