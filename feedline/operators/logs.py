"""Log envelopes: validate, unpack and profile.

A log message body is a UTF-8 JSON object ``{key, logEntry, timeIngested,
source}`` whose ``logEntry`` is an array of signed byte values holding one
gzip-compressed log line.  ``log_message_records`` validates the envelope
with Spark's JSON variant functions, unpacks the payload, profiles its bytes
and stamps the times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions.bytes_profile import byte_counts
from feedline.functions.gzip_codec import DEFAULT_MAX_BYTES, unpack_payload
from feedline.functions.text import NULL_BODY_TEXT, utf8_text
from feedline.functions.times import as_utc_ntz, parse_iso_millis
from feedline.operators.compute_once import compute_once

# Reject reasons in the order the rules are checked.
LOG_REJECT_REASONS = ["null_body", "not_json", "missing_field", "bad_payload", "bad_time"]

# Columns of the logs table.
LOGS_TABLE_COLUMNS = ["id", "line", "ingested", "processed", "length", "source", "character_map"]

_JSON_OBJECT_START = r"^[ \t\r\n]*\{"

# Typed read of the payload member; any value that is not an array of
# integers reads as null.
_PAYLOAD_SCHEMA = "struct<logEntry: array<int>>"


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _item(v: Column, place: int) -> Column:
    return F.try_variant_get(v, f"$[{place}]", "variant")


def _absent(member: Column) -> Column:
    return member.isNull() | F.is_variant_null(member)


def _kind(member: Column) -> Column:
    return F.schema_of_variant(member)


def parse_log_envelopes(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``body`` (decoded text), ``envelope_key``, ``source``, ``ingested``,
    ``payload`` (array<tinyint>) and ``reject_reason`` (null when valid).

    The work is staged so each JSON lookup and check is evaluated once per
    row: parse, pick members, type them, then decide.
    """
    # Members given twice are no fault of the envelope; the last one counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.withColumn("body", utf8_text(F.col(value_col))).withColumn(
        "_all", F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    )
    # In brackets, text or a second value after the object does not go unnoticed.
    parsed = parsed.withColumn("_v", F.when(_item(F.col("_all"), 1).isNull(), _item(F.col("_all"), 0)))
    v = F.col("_v")
    members = parsed.select(
        "*",
        _member(v, "logEntry").alias("_entry"),
        _member(v, "timeIngested").alias("_time"),
        _member(v, "source").alias("_src"),
        _member(v, "key").alias("_key"),
        F.from_json(F.col("body"), _PAYLOAD_SCHEMA)["logEntry"].alias("_ints"),
    )
    e, t, s, k, ints = (F.col(c) for c in ("_entry", "_time", "_src", "_key", "_ints"))
    typed = members.select(
        "*",
        F.when(_kind(t) == "STRING", F.try_variant_get(t, "$", "string")).alias("_time_text"),
        (_absent(e) | _absent(t) | _absent(s) | (_kind(s) != "STRING")).alias("_missing"),
        F.when(_kind(k) == "STRING", F.try_variant_get(k, "$", "string")).alias("_key_text"),
    )
    timed = typed.withColumn("_ingested", parse_iso_millis(F.col("_time_text")))
    # An array of integers, none null, all within the signed byte range.
    payload_ok = (
        ints.isNotNull()
        & (F.size(F.array_compact(ints)) == F.size(ints))
        & (F.coalesce(F.array_min(ints), F.lit(0)) >= -128)
        & (F.coalesce(F.array_max(ints), F.lit(0)) <= 127)
    )
    reason = (
        F.when(F.col(value_col).isNull(), F.lit("null_body"))
        .when(v.isNull() | ~F.col("body").rlike(_JSON_OBJECT_START), F.lit("not_json"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(~payload_ok, F.lit("bad_payload"))
        .when(F.col("_ingested").isNull(), F.lit("bad_time"))
    )
    decided = timed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return compute_once(decided.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("body"), F.lit(NULL_BODY_TEXT)).alias("body"),
        F.when(ok, F.col("_key_text")).alias("envelope_key"),
        F.when(ok, F.try_variant_get(s, "$", "string")).alias("source"),
        F.when(ok, F.col("_ingested")).alias("ingested"),
        F.when(ok, ints.cast("array<tinyint>")).alias("payload"),
        "reject_reason",
    ))


def enrich_logs(envelopes: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Unpack and profile the payload of parsed envelopes.

    Adds ``line``, ``payload_status`` (ok, corrupt or empty), ``truncated``,
    ``length`` (payload bytes) and ``character_map``.  Rejected rows keep nulls.
    """
    unpacked = envelopes.withColumn("_unpacked", unpack_payload(F.col("payload"), max_bytes))
    return unpacked.select(
        *[F.col(c) for c in envelopes.columns],
        F.col("_unpacked.line").alias("line"),
        F.col("_unpacked.status").alias("payload_status"),
        F.col("_unpacked.truncated").alias("truncated"),
        F.size("payload").cast("int").alias("length"),
        byte_counts(F.col("payload")).alias("character_map"),
    ).withColumn("length", F.when(F.col("payload").isNotNull(), F.col("length")))


def log_message_records(messages: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Parse captured log messages (``msg_partition, msg_offset, msg_ts, value``).

    ``processed`` is the broker time (zoneless UTC).  Output keeps the message
    key, ``accepted``, ``body``, ``envelope_key``, the log columns,
    ``payload_status`` and ``reject_reason``.
    """
    base = messages.select(
        "msg_partition", "msg_offset", as_utc_ntz(F.col("msg_ts")).alias("msg_ts"), "value"
    )
    env = parse_log_envelopes(base)
    rich = enrich_logs(env, max_bytes)
    return rich.select(
        "msg_partition",
        "msg_offset",
        F.col("reject_reason").isNull().alias("accepted"),
        "body",
        "envelope_key",
        "line",
        "truncated",
        "ingested",
        F.when(F.col("reject_reason").isNull(), F.col("msg_ts")).alias("processed"),
        "length",
        "source",
        "character_map",
        "payload_status",
        "reject_reason",
        "msg_ts",
    )


def accepted(records: DataFrame) -> DataFrame:
    return records.where(F.col("reject_reason").isNull())


def rejected(records: DataFrame) -> DataFrame:
    return records.where(F.col("reject_reason").isNotNull())


def dead_letters(records: DataFrame) -> DataFrame:
    """Rejected bodies as ``(failure, created_at)`` rows of the log failures table."""
    return rejected(records).select(F.col("body").alias("failure"), F.col("msg_ts").alias("created_at"))


def log_rows(records: DataFrame) -> DataFrame:
    """Accepted records shaped as the logs table (``id`` added later), with
    ``character_map`` as JSON object text."""
    return accepted(records).select(
        "line", "ingested", "processed", "length", "source", F.to_json("character_map").alias("character_map")
    )
