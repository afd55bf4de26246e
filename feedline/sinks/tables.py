"""File-table sinks: idempotent batch appends, keyed tables, time layouts."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedline.functions.times import chunk_start
from feedline.session import fresh_dir

CHUNK_DAYS = 7
# Blanks at the ends, line ends and quotes inside a value survive a round trip.
CSV_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "escape": '"'}


#: Batch numbers from here on belong to separate loads, lower ones to a stream's batches.
FIRST_LOAD = 1 << 48


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={int(batch_id)}"


def load_id(source: str) -> int:
    """A batch number for loading ``source``: the same at every rerun, and above any stream's."""
    return FIRST_LOAD + int(hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:11], 16)


def read_back(written: DataFrame, path: str) -> DataFrame:
    """Read a table with the columns and types of ``written``, rows or not."""
    return written.sparkSession.read.schema(written.schema).parquet(path)


def save_table(df: DataFrame, label: str, *, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    Later steps start from the files, so an executor lost afterwards costs no
    recomputation, and nothing downstream evaluates ``df`` a second time.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_files(df: DataFrame, *folder_cols: str) -> DataFrame:
    """Bring the rows of a folder together before they are written.

    Spark sizes the resulting tasks by their bytes: small folders share a task
    and a large one is split over several, so neither tiny files nor one
    overfull task come out.
    """
    return df.hint("rebalance", *folder_cols)


def write_batch(
    df: DataFrame,
    table: str,
    batch_id: int,
    *,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
) -> None:
    """Write one micro-batch (or backfill run) into its own ``batch=<id>`` folder.

    The folder is replaced as a whole, so retrying a batch never duplicates
    rows.  Reading ``table`` gives the union of all batches, with ``batch`` as
    a partition column.
    """
    out = few_files(df, *partition_by) if partition_by else df
    out = out.sortWithinPartitions(*partition_by, *sort_within) if (partition_by or sort_within) else out
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(table, batch_id))


def add_chunk(df: DataFrame, time_col: str, days: int = CHUNK_DAYS, chunk_col: str = "chunk") -> DataFrame:
    """Add the start of the ``days``-long interval (aligned to 1970-01-01) holding ``time_col``."""
    return df.withColumn(chunk_col, chunk_start(F.col(time_col), days))


def write_time_partitioned(
    df: DataFrame,
    path: str,
    time_col: str,
    *,
    days: int = CHUNK_DAYS,
    sort_within: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Lay a table out in folders of ``days``-long chunks of ``time_col``.

    Each chunk goes to as many files as its size calls for, so a busy week
    never lands in one task and a quiet one is a single file.  Files are
    ordered inside by ``sort_within``, which keeps min/max statistics tight
    for range reads.
    Returns the stored table.
    """
    chunked = add_chunk(df, time_col, days)
    few_files(chunked, "chunk").sortWithinPartitions("chunk", *sort_within).write.mode(mode).partitionBy("chunk").parquet(path)
    return read_back(chunked, path)


def read_time_range(
    spark: SparkSession,
    path: str,
    time_col: str,
    start,
    end,
    *,
    days: int = CHUNK_DAYS,
    schema: StructType | None = None,
) -> DataFrame:
    """Rows with ``start <= time_col < end`` from a chunked table.

    The chunk bounds are derived from the range, so Spark prunes every chunk
    folder that cannot overlap it before reading any file.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    table = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    # chunk <= time < chunk + days: overlap needs chunk > start - days and chunk < end.
    first_chunk = chunk_start(lo, days)
    return table.where(
        (F.col("chunk") >= first_chunk)
        & (F.col("chunk") < hi)
        & (F.col(time_col) >= lo)
        & (F.col(time_col) < hi)
    )


def write_keyed(df: DataFrame, path: str, key: str, buckets: int, *, mode: str = "overwrite") -> None:
    """Write a table hash-partitioned on ``key`` into ``bucket=<n>`` folders.

    A merge later rewrites only the buckets its keys fall in.
    """
    few_files(df.withColumn("bucket", key_bucket(F.col(key), buckets)), "bucket").write.mode(mode).partitionBy("bucket").parquet(path)


def key_bucket(key, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(int(buckets))).cast("int")


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Replace the content of ``path`` with CSV files that start with a header line."""
    df.write.mode("overwrite").option("header", "true").options(**CSV_EXACT).csv(path)


def without_nul(df: DataFrame) -> DataFrame:
    """Remove NUL characters from every string column (databases such as
    PostgreSQL cannot store them in text)."""
    return df.select(
        *[
            F.replace(F.col(f.name), F.lit("\u0000"), F.lit("")).alias(f.name)
            if f.dataType.typeName() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    *,
    batch_size: int = 5000,
    num_partitions: int | None = None,
    strip_nul: bool = True,
) -> None:
    """Append rows to an existing database table with batched, typed inserts.

    Nothing is created: the table must exist.  Each task opens one connection
    and sends ``batch_size`` rows per round trip; ``num_partitions`` caps the
    concurrent connections.  Columns the database fills itself (such as a
    serial id) are simply left out of ``df``.  NULs are removed from text
    unless ``strip_nul`` is False.  For PostgreSQL, add
    ``reWriteBatchedInserts=true`` to the URL to send multi-row inserts.
    """
    out = without_nul(df) if strip_nul else df
    writer = out.write.mode("append").option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties or {})


def list_versions(spark: SparkSession, path: str, prefix: str = "version=") -> list[int]:
    """Numbers of the completely written ``<prefix><n>`` folders directly under ``path``.

    A folder counts once its writer has left the ``_SUCCESS`` marker.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            tail = name[len(prefix):]
            if tail.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(tail))
    return sorted(found)


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write a complete snapshot as ``path/version=<n>``; readers take the highest."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={int(version)}")


def add_to_version(counts: DataFrame, path: str, version: int, keys: Sequence[str]) -> None:
    """Add ``counts`` to the newest snapshot before ``version`` and write the sums per key as that version.

    Keys whose sums are all zero are left out.
    """
    before, values = read_latest_version(counts.sparkSession, path, before=version), [c for c in counts.columns if c not in keys]
    rows = counts if before is None else counts.unionByName(before)
    sums = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])
    write_version(sums.where(F.greatest(*[F.abs(c) for c in values], F.lit(0)) > 0), path, version)


def read_latest_version(spark: SparkSession, path: str, *, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (of those before a version) written by ``write_version``, or None."""
    versions = [n for n in list_versions(spark, path) if before is None or n < before]
    if not versions:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/version={versions[-1]}")
