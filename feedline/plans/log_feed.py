"""Batch jobs over captured log messages.

Each job reads the capture table ``log_feed`` from a tables folder, decodes
the distinct messages once (envelope checks, gzip unpacking with the default
1 MiB cap, byte profile), and reports on the accepted or rejected ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.gzip_codec import DEFAULT_MAX_BYTES, LEGACY_MAX_BYTES
from feedline.functions.levels import log_level
from feedline.functions.text import utf8_length
from feedline.functions.times import epoch_micros, from_epoch_micros, seconds_between
from feedline.operators import logs as L
from feedline.operators.gaps import offset_gaps
from feedline.operators.ids import assign_ids
from feedline.operators.ordered import with_previous
from feedline.operators.percentiles import approx_percentiles, exact_percentiles
from feedline.operators.topk import top_k_with_ties
from feedline.session import ensure_checkpoint_dir, read_table, use_utc
from feedline.sources.messages import MESSAGE_KEY, distinct_messages

LOG_RECORD_COLUMNS = [
    "msg_partition", "msg_offset", "accepted", "line", "truncated", "ingested",
    "processed", "length", "source", "character_map",
]


def log_message_records(spark: SparkSession, tables_dir: str, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Decoded distinct log messages with accept/reject details."""
    use_utc(spark)
    feed = read_table(spark, tables_dir, "log_feed")
    return L.log_message_records(distinct_messages(feed), max_bytes)


def accepted_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted distinct log messages decoded with the default cap.

    Copies are dropped first: unpacking costs more than the shuffle, which also
    spreads it over all tasks.
    """
    return L.accepted(log_message_records(spark, tables_dir))


def log_records(spark: SparkSession, tables_dir: str, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Every distinct log message as a log record or a rejection."""
    return log_message_records(spark, tables_dir, max_bytes).select(*LOG_RECORD_COLUMNS)


def log_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected distinct messages counted by the first rule they break."""
    rej = L.rejected(log_message_records(spark, tables_dir))
    return rej.groupBy(F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("messages"))


def log_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages as rows of the log failures table."""
    return L.dead_letters(log_message_records(spark, tables_dir))


def byte_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted message: payload length and count of each signed byte value."""
    acc = accepted_logs(spark, tables_dir)
    return acc.select("msg_partition", "msg_offset", "length", "character_map")


def log_volume_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, compressed bytes and text bytes per source file."""
    acc = accepted_logs(spark, tables_dir)
    agg = acc.groupBy("source").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("length").cast("bigint")).alias("payload_bytes"),
        F.sum(utf8_length(F.col("line")).cast("bigint")).alias("text_bytes"),
    )
    ratio = F.when(F.col("payload_bytes") != 0, F.col("text_bytes").cast("double") / F.col("payload_bytes").cast("double"))
    return agg.withColumn("compression_ratio", ratio)


def global_byte_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each signed byte value over all accepted payloads.

    The per-message maps are exploded and summed with map-side combining, so
    each task ships at most 256 partial rows.
    """
    acc = accepted_logs(spark, tables_dir)
    pairs = acc.select(F.explode("character_map").alias("k", "n"))
    return pairs.groupBy(F.col("k").cast("int").alias("byte_value")).agg(
        F.sum(F.col("n").cast("bigint")).alias("occurrences")
    )


def _delivery_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    acc = accepted_logs(spark, tables_dir)
    return acc.select("source", seconds_between(F.col("processed"), F.col("ingested")).alias("lag_seconds"))


def log_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p99 and maximum of broker delivery lag per source."""
    q = exact_percentiles(_delivery_lags(spark, tables_dir), "source", "lag_seconds", [50, 99, 100],
                          names=["p50", "p99", "max_lag"])
    return q.select("source", F.col("n").alias("messages"), "p50", "p99", "max_lag")


def late_log_messages(spark: SparkSession, tables_dir: str, seconds: int = 3600) -> DataFrame:
    """Accepted messages that reached the broker more than ``seconds`` after ingestion."""
    acc = accepted_logs(spark, tables_dir)
    lag = seconds_between(F.col("processed"), F.col("ingested"))
    return acc.where(lag > F.lit(float(seconds))).select(
        "msg_partition", "msg_offset", "source", "ingested",
        F.col("processed").alias("msg_ts"), F.floor(lag).cast("bigint").alias("lag_seconds"),
    )


def leveled_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages with their severity level."""
    return accepted_logs(spark, tables_dir).withColumn("level", log_level(F.col("line")))


def log_level_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per source, ingestion hour and severity level."""
    lv = leveled_logs(spark, tables_dir)
    return lv.groupBy("source", F.date_trunc("hour", "ingested").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("lines")
    )


def resent_log_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope keys delivered in two or more messages."""
    acc = accepted_logs(spark, tables_dir).where(F.col("envelope_key").isNotNull())
    agg = acc.groupBy("envelope_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("processed").alias("first_ts"), F.max("processed").alias("last_ts")
    )
    return agg.where(F.col("copies") >= 2)


DEDUP_COLUMNS = ["envelope_key", "msg_partition", "msg_offset", "line", "ingested", "processed",
                 "length", "source", "character_map"]


def dedup_by_key(records: DataFrame, columns: Sequence[str] = DEDUP_COLUMNS) -> DataFrame:
    """Keep one message per envelope key: the least (msg_ts, msg_partition, msg_offset).

    Messages without a key are all kept.  The choice is a grouped ``min`` over
    a struct, combined map-side, so a key resent many times is never gathered
    whole in one task.
    """
    keyed = records.where(F.col("envelope_key").isNotNull())
    order = F.struct("processed", "msg_partition", "msg_offset")
    best = keyed.groupBy("envelope_key").agg(F.min_by(F.struct(*[c for c in columns if c != "envelope_key"]), order).alias("_m"))
    loose = records.where(F.col("envelope_key").isNull()).select(*columns)
    return best.select("envelope_key", "_m.*").select(*columns).unionByName(loose)


def logs_dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages once per envelope key, dropping resent envelopes."""
    return dedup_by_key(accepted_logs(spark, tables_dir))


def truncated_log_lines(spark: SparkSession, tables_dir: str, limit: int = LEGACY_MAX_BYTES) -> DataFrame:
    """Per source, lines longer than the legacy 256-byte decoding limit."""
    acc = accepted_logs(spark, tables_dir)
    size = utf8_length(F.col("line")).cast("bigint")
    agg = acc.groupBy("source").agg(
        F.count(F.when(size > limit, 1)).alias("long_lines"),
        F.count(F.lit(1)).alias("messages"),
        F.max(size).alias("max_bytes_seen"),
    )
    return agg.where(F.col("long_lines") > 0)


def corrupt_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, payloads that decode, are corrupt, or are empty."""
    acc = accepted_logs(spark, tables_dir)
    st = F.col("payload_status")
    return acc.groupBy("source").agg(
        F.count(F.when(st == "ok", 1)).alias("ok"),
        F.count(F.when(st == "corrupt", 1)).alias("corrupt"),
        F.count(F.when(st == "empty", 1)).alias("empty"),
    )


def distinct_sources_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sources active per ingestion day (HyperLogLog++, 1% error)."""
    acc = accepted_logs(spark, tables_dir)
    return acc.groupBy(F.col("ingested").cast("date").alias("day")).agg(
        F.approx_count_distinct("source", 0.01).alias("sources")
    )


def log_line_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median and 95th percentile of line bytes per source."""
    acc = accepted_logs(spark, tables_dir).select("source", utf8_length(F.col("line")).cast("bigint").alias("n_bytes"))
    q = approx_percentiles(acc, "source", "n_bytes", [50, 95])
    return q.select("source", F.col("n").alias("messages"), "p50", "p95")


def top_sources(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sources with the most accepted messages, ties kept."""
    counts = accepted_logs(spark, tables_dir).groupBy("source").agg(F.count(F.lit(1)).alias("messages"))
    return top_k_with_ties(counts, "messages", k).select("source", "messages", "rank")


def log_partition_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages and body bytes per topic partition and broker hour."""
    use_utc(spark)
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    msgs = distinct_messages(read_table(spark, tables_dir, "log_feed").select(*MESSAGE_KEY, "msg_ts", size.alias("size")))
    hour = F.date_trunc("hour", F.col("msg_ts").cast("timestamp_ntz"))
    return msgs.groupBy("msg_partition", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("size").alias("body_bytes"),
    )


def log_feed_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing from each log topic partition."""
    return offset_gaps(read_table(spark, tables_dir, "log_feed"))


def five_minute_start(ts):
    """Start of the 5-minute interval (aligned to the hour) holding a zoneless time."""
    width = 5 * 60 * 1_000_000
    m = epoch_micros(ts)
    return from_epoch_micros(m - F.pmod(m, F.lit(width)))


def error_bursts_by_source(spark: SparkSession, tables_dir: str, threshold: int = 20) -> DataFrame:
    """5-minute windows in which a source logs at least ``threshold`` ERROR/FATAL lines."""
    lv = leveled_logs(spark, tables_dir)
    agg = lv.groupBy("source", five_minute_start(F.col("ingested")).alias("window_start")).agg(
        F.count(F.when(F.col("level").isin("ERROR", "FATAL"), 1)).alias("errors"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.where(F.col("errors") >= threshold)


def assign_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids 1..n for the accepted distinct messages, fixed by their keys."""
    env = L.parse_log_envelopes(
        distinct_messages(read_table(spark, tables_dir, "log_feed")).select(*MESSAGE_KEY, "value")
    )
    acc = env.where(F.col("reject_reason").isNull()).select(*MESSAGE_KEY)
    return assign_ids(acc, MESSAGE_KEY).select(*MESSAGE_KEY, "id")


# Client, identity, user, [time], "METHOD PATH PROTOCOL", status and bytes of an access-log line.
REQUEST_LINE = r'\A[^ ]+ [^ ]+ [^ ]+ \[[^\]]*\] "([A-Z]+) ([^ "]+) [^ "]+" ([0-9]{3}) ([0-9]{1,15}|-)(?: |\z)'


def endpoint_traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and bytes per endpoint, method and hour, resent envelopes counted once.

    Numbers in a path become ``{id}``, so that calls of one endpoint come together.
    """
    line = F.col("line")
    part = [F.regexp_extract(line, REQUEST_LINE, i) for i in range(1, 5)]
    path = F.regexp_replace(F.substring_index(part[1], "?", 1), r"(?<![^/])[0-9]+(?![^/])", "{id}")
    request = F.when(line.rlike(REQUEST_LINE), F.struct(
        path.alias("endpoint"), part[0].alias("method"), part[2].cast("int").alias("status"),
        F.coalesce(part[3].try_cast("bigint"), F.lit(0)).alias("bytes"),
    ))
    columns = ["envelope_key", "ingested", "request"]
    logs = dedup_by_key(accepted_logs(spark, tables_dir).withColumn("request", request), columns).where("request is not null")
    traffic = logs.select("request.*", F.date_trunc("hour", "ingested").alias("hour")).groupBy("endpoint", "method", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.sum("bytes").alias("bytes_sent"),
    )
    return traffic.withColumn("error_rate", F.col("server_errors").cast("double") / F.col("requests"))


def log_source_silences(spark: SparkSession, tables_dir: str, factor: float = 10.0) -> DataFrame:
    """Stretches without messages longer than ``factor`` times a source's median gap.

    The stretch from a source's last message to the latest of all sources is
    reported as ``ongoing``.
    """
    ensure_checkpoint_dir(spark)
    times = accepted_logs(spark, tables_dir).select("source", "ingested").distinct().checkpoint()
    latest = times.agg(F.max("ingested").cast("string")).first()[0]
    steps = with_previous(times, "source", ["ingested"], ["ingested"]).where("previous is not null")

    def stretch(start: Column, end: Column, ongoing: bool) -> list[Column]:
        millis = F.timestamp_diff("MILLISECOND", start, end)
        return [F.col("source"), start.alias("silent_from"), end.alias("silent_to"), millis.alias("gap_ms"), F.lit(ongoing).alias("ongoing")]

    gaps = steps.select(*stretch(F.col("previous.ingested"), F.col("ingested"), False)).checkpoint()
    usual = exact_percentiles(gaps, "source", "gap_ms", [50], names=["usual_gap_ms"]).select("source", "usual_gap_ms")
    last = times.groupBy("source").agg(F.max("ingested").alias("ingested"))
    tails = last.select(*stretch(F.col("ingested"), F.lit(latest).cast("timestamp_ntz"), True))
    silent = gaps.unionByName(tails).join(usual, "source").where(F.col("gap_ms") > F.col("usual_gap_ms") * F.lit(factor))
    return silent.select("source", "silent_from", "silent_to", "gap_ms", "usual_gap_ms", "ongoing")


# The same results in plain SQL (DuckDB, tables as views under their names),
# for jobs whose result SQL can state; the tests compare the jobs with it.

LOG_OFFSET_GAPS_SQL = """
WITH offs AS (SELECT DISTINCT msg_partition, msg_offset FROM log_feed),
     prev AS (
       SELECT msg_partition, msg_offset,
              lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS before
       FROM offs)
SELECT msg_partition, before + 1 AS gap_start, msg_offset - 1 AS gap_end,
       msg_offset - before - 1 AS missing
FROM prev
WHERE msg_offset > before + 1
"""

PARTITION_HOURLY_THROUGHPUT_SQL = """
WITH msgs AS (
  SELECT msg_partition, msg_offset, any_value(msg_ts) AS msg_ts, any_value(value) AS value
  FROM log_feed GROUP BY msg_partition, msg_offset)
SELECT msg_partition, date_trunc('hour', timezone('UTC', msg_ts)) AS hour,
       count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS body_bytes
FROM msgs
GROUP BY msg_partition, date_trunc('hour', timezone('UTC', msg_ts))
"""
