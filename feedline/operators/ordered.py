"""Rows of a group in order, each with its number and the row before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.session import ensure_checkpoint_dir


def with_previous(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Add ``place`` (from 1, within ``group``) and ``previous``, a struct of ``carry``.

    ``previous`` is null on a group's first row.  The order columns must tell
    the rows of a group apart.  Rows are range-partitioned by group and order,
    so a group of any size is spread over many tasks; what a slice needs to know
    of the slices before it is one row, and at most one group per slice
    needs it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Saved, so that every use below sees the same slices.
    rows = df.checkpoint().repartitionByRange(slices, group, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_slice", group).orderBy(*order)
    values = F.struct(*carry)
    numbered = rows.withColumn("place", F.row_number().over(inside)).withColumn("previous", F.lag(values).over(inside))
    ends = rows.groupBy("_slice", group).agg(F.count(F.lit(1)).alias("_rows"), F.max_by(values, F.struct(*order)).alias("_last"))
    by_slice = Window.partitionBy(group).orderBy("_slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    continued = ends.select(
        F.col("_slice").alias("_at"), F.col(group).alias("_of"), F.sum("_rows").over(earlier).alias("_before"), F.lag("_last").over(by_slice).alias("_last")
    ).where("_before is not null")
    joined = numbered.join(F.broadcast(continued), (F.col("_slice") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_of")), "left")
    return joined.select(
        *df.columns,
        (F.col("place") + F.coalesce("_before", F.lit(0))).cast("long").alias("place"),
        F.when(F.col("place") == 1, F.col("_last")).otherwise(F.col("previous")).alias("previous"),
    )
