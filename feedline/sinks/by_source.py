"""Tables whose rows come from files that may be corrected and loaded again.

Every load writes its rows to a ``load=<n>`` folder and then notes, in one small
list, which load holds each source now.  Readers keep the rows of that load, so
a source's old rows leave all tables at the same moment, also where its new
edition has none, and a load that breaks off changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedline.sinks.changes import BATCH, newest, read_change_sets, write_changes
from feedline.sinks.tables import few_files, list_versions


def loaded_sources(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """Every source loaded so far with its ``load`` and what was noted of it; None before the first load."""
    return read_change_sets(spark, f"{root}/_sources", newest(keys, ["load"]))


def replace_sources(tables: Mapping[str, DataFrame], root: str, sources: DataFrame, keys: Sequence[str]) -> None:
    """Write the rows of ``sources`` to each of ``tables``, in place of all rows they had before.

    ``sources`` has one row per source, with ``keys`` and anything to note of it.
    Only one load may run at a time.
    """
    spark = sources.sparkSession
    load = max(list_versions(spark, f"{root}/_sources/changes", f"{BATCH}="), default=-1) + 1
    for name, rows in tables.items():
        few_files(rows, *keys).write.mode("overwrite").parquet(f"{root}/{name}/load={load}")
    write_changes(sources.withColumn("load", F.lit(load).cast("long")), f"{root}/_sources", load, keys, ["load"])


def read_sources(spark: SparkSession, root: str, table: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The rows of each source as last loaded."""
    rows = spark.read.schema(StructType([*schema.fields]).add("load", "long")).parquet(f"{root}/{table}")
    current = loaded_sources(spark, root, keys)
    return rows.join(current.select(*keys, "load"), [*keys, "load"], "left_semi").select(*schema.names)
