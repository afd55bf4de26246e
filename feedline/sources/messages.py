"""Topic messages: batch captures, live topics and distinct-message views.

Every message source yields ``msg_partition int, msg_offset bigint,
msg_ts timestamp, value binary``.  A message is identified by its topic
partition and offset; a capture may hold the same message more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_KEY = ["msg_partition", "msg_offset"]
MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, msg_ts timestamp, value binary"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (msg_partition, msg_offset).

    Rows captured twice are exact copies, so any one of them stands for the
    message.  This is a hash aggregate on the message key with map-side
    combining; keys are nearly unique, so no single task receives a hot group.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream the values of a Kafka topic from the earliest offset.

    Needs the Spark Kafka connector on the classpath.  Keys and headers are
    not used.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        "value",
    )


def read_capture_stream(
    spark: SparkSession,
    folder: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream message captures stored as Parquet files in ``folder``, which may be a pattern.

    New files are picked up as they land; with ``file_glob`` only matching file
    names are read.  Offsets of the files already read live in the query's
    checkpoint, so a restarted query continues where it stopped.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select("msg_partition", "msg_offset", "msg_ts", "value")
