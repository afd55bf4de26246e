"""Completeness of a capture: offsets missing from each topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.session import ensure_checkpoint_dir


def offset_gaps(messages: DataFrame, partition_col: str = "msg_partition", offset_col: str = "msg_offset") -> DataFrame:
    """Maximal runs of absent offsets strictly inside each partition's range.

    Distinct offsets are range-partitioned by (partition, offset) so one topic
    partition holding most of the data is spread over many tasks.  Each task
    finds the gaps between neighbours it holds; the gap that straddles two
    tasks is found by comparing each slice's first offset with the previous
    slice's last offset, which needs only one small row per slice.
    """
    spark = messages.sparkSession
    ensure_checkpoint_dir(spark)
    nparts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    offs = (
        messages.select(partition_col, offset_col)
        .distinct()
        .repartitionByRange(nparts, partition_col, offset_col)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()  # so that every use below sees the same slices
    )
    inner = Window.partitionBy("_part", partition_col).orderBy(offset_col)
    local = (
        offs.withColumn("_prev", F.lag(offset_col).over(inner))
        .where(F.col("_prev").isNotNull() & (F.col(offset_col) > F.col("_prev") + 1))
        .select(partition_col, (F.col("_prev") + 1).alias("gap_start"), (F.col(offset_col) - 1).alias("gap_end"))
    )
    slices = offs.groupBy("_part", partition_col).agg(
        F.min(offset_col).alias("_first"), F.max(offset_col).alias("_last")
    )
    order = Window.partitionBy(partition_col).orderBy("_part")
    across = (
        slices.withColumn("_prev_last", F.lag("_last").over(order))
        .where(F.col("_prev_last").isNotNull() & (F.col("_first") > F.col("_prev_last") + 1))
        .select(
            partition_col,
            (F.col("_prev_last") + 1).alias("gap_start"),
            (F.col("_first") - 1).alias("gap_end"),
        )
    )
    return local.unionByName(across).withColumn(
        "missing", F.col("gap_end") - F.col("gap_start") + F.lit(1)
    )
