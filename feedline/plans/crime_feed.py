"""Batch jobs over captured crime messages.

Each job reads the capture table ``crime_feed`` from a tables folder, parses the
distinct messages once with the incident field rules, and reports on them.
"Current versions" are the latest revision of each incident id: the accepted
message with the greatest ``updated_on``, ties broken by the greatest
``(msg_ts, msg_partition, msg_offset)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions.text import is_utf8, utf8_text
from feedline.functions.times import seconds_between
from feedline.operators import crimes as C
from feedline.operators.gaps import offset_gaps
from feedline.operators.percentiles import approx_percentiles, exact_percentiles
from feedline.operators.versions import latest_versions
from feedline.session import read_table, use_utc
from feedline.sources.messages import MESSAGE_KEY, distinct_messages

VERSION_ORDER = ["updated_on", "msg_ts", "msg_partition", "msg_offset"]
SECONDS_PER_DAY = 86_400


def crime_message_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed distinct crime messages, with the broker time as the clock."""
    use_utc(spark)
    feed = read_table(spark, tables_dir, "crime_feed")
    return C.crime_message_records(distinct_messages(feed))


def accepted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted distinct crime messages.

    Messages are parsed before copies are dropped, so that only the columns a
    job uses are shuffled, not whole bodies.
    """
    use_utc(spark)
    return distinct_messages(C.accepted(C.crime_message_records(read_table(spark, tables_dir, "crime_feed"))))


def current_versions(
    spark: SparkSession, tables_dir: str, *, with_history: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """The latest accepted revision of every incident id, with ``extra`` parse columns.

    With ``with_history`` the result also has ``versions`` (accepted messages
    for the id) and ``first_seen`` (their least broker time).
    """
    recs = accepted_messages(spark, tables_dir)
    return latest_versions(
        recs,
        "id",
        VERSION_ORDER,
        [*C.CRIME_COLUMNS, *extra],
        count_as="versions" if with_history else None,
        first_seen=("msg_ts", "first_seen") if with_history else None,
    )


def crime_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct crime message as a typed incident record or a rejection."""
    recs = crime_message_records(spark, tables_dir)
    return recs.select("msg_partition", "msg_offset", "accepted", "raw", *C.CRIME_COLUMNS, "created_at")


def crime_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected distinct messages counted by the first rule they break."""
    recs = C.rejected(crime_message_records(spark, tables_dir))
    return recs.groupBy(F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("messages"))


def crime_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages as rows of the failures table: the line as received."""
    return C.dead_letters(crime_message_records(spark, tables_dir))


def crimes_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each incident, with its version count and first sighting."""
    cur = current_versions(spark, tables_dir, with_history=True)
    return cur.select(*C.CRIME_COLUMNS, "versions", "first_seen")


def crime_message_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bodies delivered at two or more offsets, with first and last time."""
    use_utc(spark)
    msgs = distinct_messages(read_table(spark, tables_dir, "crime_feed")).where(F.col("value").isNotNull())
    agg = msgs.groupBy(F.col("value").alias("body")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("msg_ts").cast("timestamp_ntz").alias("first_ts"),
        F.max("msg_ts").cast("timestamp_ntz").alias("last_ts"),
    )
    return agg.where(F.col("copies") >= 2)


def crime_type_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, arrests and domestic cases per primary type and year."""
    cur = current_versions(spark, tables_dir)
    return cur.groupBy("primary_type", "year").agg(
        F.count(F.lit(1)).alias("crimes"),
        F.count(F.when(F.col("arrest"), 1)).alias("arrests"),
        F.count(F.when(F.col("domestic"), 1)).alias("domestic"),
    )


def district_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per district and calendar month of the event date."""
    cur = current_versions(spark, tables_dir)
    month = F.trunc(F.col("date").cast("date"), "month")
    return cur.groupBy("district", month.alias("month")).agg(F.count(F.lit(1)).alias("crimes"))


def arrest_rate_by_district_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of incidents with an arrest per district and primary type."""
    cur = current_versions(spark, tables_dir)
    agg = cur.groupBy("district", "primary_type").agg(
        F.count(F.lit(1)).alias("crimes"), F.count(F.when(F.col("arrest"), 1)).alias("arrests")
    )
    return agg.withColumn("arrest_rate", F.col("arrests").cast("double") / F.col("crimes").cast("double"))


def finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def crime_hotspot_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and arrests per 0.01-degree latitude/longitude cell."""
    cur = current_versions(spark, tables_dir)
    lat, lon = F.col("latitude"), F.col("longitude")
    located = cur.where(~((lat == 0.0) & (lon == 0.0)) & finite(lat) & finite(lon))
    cells = located.select(
        F.floor(lat * 100).cast("bigint").alias("lat_cell"),
        F.floor(lon * 100).cast("bigint").alias("lon_cell"),
        "arrest",
    )
    return cells.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("crimes"), F.count(F.when(F.col("arrest"), 1)).alias("arrests")
    )


def crime_location_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, how many current incidents carry defaulted location fields."""
    cur = current_versions(spark, tables_dir)
    return cur.groupBy("district").agg(
        F.count(F.lit(1)).alias("crimes"),
        F.count(F.when((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0), 1)).alias("no_coordinates"),
        F.count(F.when(F.col("ward") == C.WARD_DEFAULT, 1)).alias("no_ward"),
        F.count(F.when(F.col("location") == "", 1)).alias("no_location"),
    )


def top_blocks_by_district(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` blocks with the most current incidents per district, ties kept.

    Counting is a partial aggregate; only the per-block counts of a district,
    not its incidents, meet in the ranking window.
    """
    cur = current_versions(spark, tables_dir)
    counts = cur.groupBy("district", "block").agg(F.count(F.lit(1)).alias("crimes"))
    w = Window.partitionBy("district").orderBy(F.col("crimes").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def district_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted incidents per district text, with the sum of their wards.

    A defaulted ward counts as -1.  Partial aggregation before the shuffle keeps
    a hot district from landing whole in one task.
    """
    recs = accepted_messages(spark, tables_dir)
    return recs.groupBy("district").agg(
        F.count(F.lit(1)).alias("crime_count"), F.sum(F.col("ward").cast("bigint")).alias("ward_sum")
    )


def _report_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_versions(spark, tables_dir)
    return cur.select("primary_type", (seconds_between(F.col("updated_on"), F.col("date")) / 3600.0).alias("lag_hours"))


def crime_report_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50/p90/p99 of reporting lag in hours per primary type."""
    q = exact_percentiles(_report_lags(spark, tables_dir), "primary_type", "lag_hours", [50, 90, 99])
    return q.select("primary_type", F.col("n").alias("versions"), "p50", "p90", "p99")


def crime_report_lag_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based p50/p90/p99 of reporting lag per primary type (rank error < 1%)."""
    q = approx_percentiles(_report_lags(spark, tables_dir), "primary_type", "lag_hours", [50, 90, 99])
    return q.select("primary_type", F.col("n").alias("versions"), "p50", "p90", "p99")


def distinct_cases_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct case numbers per district (HyperLogLog++, 1% error)."""
    recs = accepted_messages(spark, tables_dir)
    return recs.groupBy("district").agg(F.approx_count_distinct("case_number", 0.01).alias("cases"))


def case_number_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident ids reported under two or more case numbers."""
    recs = accepted_messages(spark, tables_dir).groupBy("id", "case_number").agg(F.count(F.lit(1)).alias("n"))
    agg = recs.groupBy("id").agg(F.array_sort(F.collect_list("case_number")).alias("case_numbers"), F.sum("n").alias("messages"))
    return agg.where(F.size("case_numbers") >= 2)


def iucr_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offence codes seen with more than one (primary type, FBI code) pair."""
    recs = accepted_messages(spark, tables_dir).groupBy("iucr", "primary_type", "fbi_code").agg(F.count(F.lit(1)).alias("n"))
    shown = F.collect_list(F.concat_ws("|", "primary_type", "fbi_code"))
    agg = recs.groupBy("iucr").agg(F.array_sort(shown).alias("pairs"), F.sum("n").alias("messages"))
    return agg.where(F.size("pairs") >= 2)


def crime_late_records(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Accepted messages that reached the broker more than ``days`` after the event."""
    recs = accepted_messages(spark, tables_dir)
    lag = seconds_between(F.col("msg_ts"), F.col("date"))
    late = recs.where(lag > F.lit(float(days * SECONDS_PER_DAY)))
    return late.select(
        "msg_partition",
        "msg_offset",
        "id",
        "date",
        "msg_ts",
        F.floor(lag / F.lit(float(SECONDS_PER_DAY))).cast("int").alias("lag_days"),
    )


def crime_feed_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing from each crime topic partition."""
    return offset_gaps(read_table(spark, tables_dir, "crime_feed"))


def crime_feed_recaptures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stored more than once in the capture, with their copy count."""
    feed = read_table(spark, tables_dir, "crime_feed")
    counts = feed.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def crime_arrest_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents whose arrest flag turned true in a later revision.

    Per id, messages are ordered by (updated_on, msg_ts, msg_partition,
    msg_offset).  A first aggregate finds the earliest non-arrest message and
    whether any arrest message follows it; a second, over the arrest messages
    of those ids only, finds the first arrest after it.  Both aggregates
    combine map-side, so a hot id is never gathered in one task.
    """
    recs = accepted_messages(spark, tables_dir)
    key = F.struct(*[F.col(c) for c in VERSION_ORDER])
    per_id = recs.groupBy("id").agg(
        F.min(F.when(~F.col("arrest"), key)).alias("_first_false"),
        F.max(F.when(F.col("arrest"), key)).alias("_last_true"),
        F.count(F.lit(1)).alias("revisions"),
    )
    candidates = per_id.where(F.col("_first_false") < F.col("_last_true"))
    trues = recs.where(F.col("arrest")).select("id", key.alias("_key"))
    after = (
        trues.join(candidates.select("id", "_first_false"), "id")
        .where(F.col("_key") > F.col("_first_false"))
        .groupBy("id")
        .agg(F.min("_key").alias("_first_true_after"))
    )
    return candidates.join(after, "id").select(
        "id",
        F.col("_first_false.updated_on").alias("first_false_update"),
        F.col("_first_true_after.updated_on").alias("arrest_update"),
        "revisions",
    )


def _digits_value(text):
    """Decimal digit text without leading zeros ('0' for all zeros)."""
    stripped = F.regexp_replace(text, r"^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def beat_district_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages whose beat does not lie in their district.

    A beat lies in a district when the beat without its last two digits equals
    the district as a number.  Numbers are compared as digit strings without
    leading zeros, so arbitrarily long values compare exactly.
    """
    recs = accepted_messages(spark, tables_dir)
    beat, district = F.col("beat"), F.col("district")
    beat_ok = beat.rlike(r"\A[0-9]{3,}\z")
    district_ok = district.rlike(r"\A[0-9]+\z")
    beat_head = F.expr("substring(beat, 1, length(beat) - 2)")
    lies_in = beat_ok & district_ok & (_digits_value(beat_head) == _digits_value(district))
    return recs.where(~lies_in).select("msg_partition", "msg_offset", "id", "beat", "district")


def feed_body_decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic capture: distinct messages, null bodies and invalid UTF-8 bodies."""

    def profile(table: str, topic: str) -> DataFrame:
        value = F.col("value")
        flags = read_table(spark, tables_dir, table).select(
            *MESSAGE_KEY, value.isNull().alias("empty"), (value.isNotNull() & ~is_utf8(value)).alias("invalid")
        )
        return distinct_messages(flags).agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("empty").alias("null_bodies"),
            F.count_if("invalid").alias("invalid_utf8"),
        ).select(F.lit(topic).alias("topic"), "messages", "null_bodies", "invalid_utf8")

    return profile("crime_feed", "crime").unionByName(profile("log_feed", "log"))


def crime_partition_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crime topic partition and broker day: distinct messages, body bytes,
    null bodies and rejected messages.

    Shows whether producers spread load evenly over partitions and which
    partitions carry bad input.
    """
    use_utc(spark)
    feed = read_table(spark, tables_dir, "crime_feed").withColumn("size", F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint"))
    decoded = feed.select(*MESSAGE_KEY, F.col("msg_ts").cast("timestamp_ntz").alias("msg_ts"), "size", utf8_text(F.col("value")).alias("line"))
    parsed = C.parse_crime_lines(decoded, "line", F.col("msg_ts"))
    msgs = distinct_messages(parsed.select(*MESSAGE_KEY, "msg_ts", "size", "reject_reason"))
    return msgs.groupBy("msg_partition", F.col("msg_ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("size").alias("body_bytes"),
        F.count_if(F.col("reject_reason") == "null_body").alias("null_bodies"),
        F.count("reject_reason").alias("rejected"),
    )


# The same results in plain SQL (DuckDB, tables as views under their names),
# for jobs whose result SQL can state; the tests compare the jobs with it.

RECAPTURED_MESSAGES_SQL = """
SELECT msg_partition, msg_offset, count(*) AS copies
FROM crime_feed
GROUP BY msg_partition, msg_offset
HAVING count(*) >= 2
"""

CRIME_OFFSET_GAPS_SQL = """
WITH offs AS (SELECT DISTINCT msg_partition, msg_offset FROM crime_feed),
     prev AS (
       SELECT msg_partition, msg_offset,
              lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS before
       FROM offs)
SELECT msg_partition, before + 1 AS gap_start, msg_offset - 1 AS gap_end,
       msg_offset - before - 1 AS missing
FROM prev
WHERE msg_offset > before + 1
"""

REPEATED_BODIES_SQL = """
WITH msgs AS (
  SELECT msg_partition, msg_offset, any_value(msg_ts) AS msg_ts, any_value(value) AS value
  FROM crime_feed GROUP BY msg_partition, msg_offset)
SELECT value AS body, count(*) AS copies,
       timezone('UTC', min(msg_ts)) AS first_ts, timezone('UTC', max(msg_ts)) AS last_ts
FROM msgs
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2
"""

# The incident field rules restated in DuckDB SQL (RE2 patterns), sharing no
# code with the Spark parse.  Bodies that are not valid UTF-8 are read through
# DuckDB's escaped blob text with quotes, CR, LF, NUL and backslashes restored,
# so every byte that matters to the CSV grammar is where it was.
_PARSED_MESSAGES_CTE = r"""
WITH msgs AS (
  SELECT msg_partition, msg_offset, any_value(value) AS value, timezone('UTC', any_value(msg_ts)) AS msg_ts
  FROM crime_feed GROUP BY msg_partition, msg_offset),
txt AS (
  SELECT msg_partition, msg_offset, msg_ts, value IS NULL AS null_body,
         coalesce(octet_length(value), 0) AS body_bytes,
         coalesce(try(decode(value)),
                  replace(replace(replace(replace(replace(CAST(value AS VARCHAR),
                    '\x22', '"'), '\x0D', chr(13)), '\x0A', chr(10)), '\x00', chr(0)), '\x5C', '\')) AS line
  FROM msgs),
heads AS (
  SELECT *,
    regexp_matches(line, '^(?:"(?:[^"]|"")*"|[^,"\r\n]*)(?:,(?:"(?:[^"]|"")*"|[^,"\r\n]*))*(?:[\r\n]|$)') AS valid_csv,
    regexp_extract(line, '^((?:"(?:[^"]|"")*"|[^,"\r\n]*)(?:,(?:"(?:[^"]|"")*"|[^,"\r\n]*)){21})(?:,(?:"(?:[^"]|"")*"|[^,"\r\n]*))*(?:[\r\n]|$)', 1) AS head
  FROM txt),
fields AS (
  SELECT *,
    list_transform(
      list_slice(regexp_extract_all(head, '("(?:[^"]|"")*"|[^,"]*)(?:,|$)', 1), 1, 22),
      lambda x: replace(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, chr(0), '')
    ) AS f
  FROM heads),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
    lower(f[9]) AS arrest_text, lower(f[10]) AS domestic_text,
    CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN TRY_CAST(f[18] AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(f[19], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
          AND CAST(f[19][12:13] AS INTEGER) BETWEEN 1 AND 12
          AND CAST(f[19][15:16] AS INTEGER) < 60 AND CAST(f[19][18:19] AS INTEGER) < 60
         THEN try(make_timestamp(CAST(f[19][7:10] AS BIGINT), CAST(f[19][1:2] AS BIGINT), CAST(f[19][4:5] AS BIGINT),
                                 CAST(f[19][12:13] AS BIGINT) % 12 + CASE WHEN f[19][21:22] = 'PM' THEN 12 ELSE 0 END,
                                 CAST(f[19][15:16] AS BIGINT), CAST(f[19][18:19] AS DOUBLE))) END AS updated_on,
    coalesce(CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END, -1) AS ward,
    f[12] AS district, f[6] AS primary_type
  FROM fields),
decided AS (
  SELECT *,
    CASE WHEN null_body THEN 'null_body'
         WHEN NOT valid_csv THEN 'not_csv'
         WHEN head = '' THEN 'too_few_fields'
         WHEN id IS NULL THEN 'bad_id'
         WHEN arrest_text NOT IN ('true', 'false') THEN 'bad_arrest'
         WHEN domestic_text NOT IN ('true', 'false') THEN 'bad_domestic'
         WHEN year IS NULL THEN 'bad_year'
         WHEN updated_on IS NULL THEN 'bad_updated_on'
         WHEN ward NOT BETWEEN -32768 AND 32767 THEN 'ward_range'
    END AS reason
  FROM typed)
"""

DISTRICT_TOTALS_SQL = _PARSED_MESSAGES_CTE + """
SELECT district, count(*) AS crime_count, sum(ward) AS ward_sum
FROM decided WHERE reason IS NULL
GROUP BY district
"""

REJECT_REASON_COUNTS_SQL = _PARSED_MESSAGES_CTE + """
SELECT reason, count(*) AS messages
FROM decided WHERE reason IS NOT NULL
GROUP BY reason
"""

_CURRENT_VERSIONS_CTE = _PARSED_MESSAGES_CTE + """,
current AS (
  SELECT id,
         arg_max({'district': district, 'primary_type': primary_type, 'year': year,
                  'arrest': arrest_text = 'true', 'domestic': domestic_text = 'true'},
                 {'u': updated_on, 't': msg_ts, 'p': msg_partition, 'o': msg_offset}) AS v
  FROM decided WHERE reason IS NULL
  GROUP BY id)
"""

TYPE_YEAR_COUNTS_SQL = _CURRENT_VERSIONS_CTE + """
SELECT v.primary_type AS primary_type, v.year AS year, count(*) AS crimes,
       count(*) FILTER (WHERE v.arrest) AS arrests, count(*) FILTER (WHERE v.domestic) AS domestic
FROM current
GROUP BY v.primary_type, v.year
"""

ARREST_RATE_SQL = _CURRENT_VERSIONS_CTE + """
SELECT v.district AS district, v.primary_type AS primary_type, count(*) AS crimes,
       count(*) FILTER (WHERE v.arrest) AS arrests,
       CAST(count(*) FILTER (WHERE v.arrest) AS DOUBLE) / count(*) AS arrest_rate
FROM current
GROUP BY v.district, v.primary_type
"""

PARTITION_DAILY_VOLUME_SQL = _PARSED_MESSAGES_CTE + """
SELECT msg_partition, CAST(msg_ts AS DATE) AS day, count(*) AS messages,
       sum(body_bytes) AS body_bytes, count(*) FILTER (WHERE null_body) AS null_bodies,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM decided
GROUP BY msg_partition, CAST(msg_ts AS DATE)
"""
