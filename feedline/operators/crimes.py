"""Crime messages: decode, split, type, validate and route.

A crime message body is one CSV line of an incident record with 22 fields.
``parse_crime_lines`` turns a DataFrame with a ``line`` column into typed
columns plus ``reject_reason`` (null when the record is accepted).  It is a
single narrow projection, so it runs unchanged on batch and streaming
DataFrames and keeps the whole parse inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions.csv_fields import is_csv_record, leading_fields
from feedline.functions.text import NULL_BODY_TEXT, utf8_text
from feedline.functions.times import as_utc_ntz, parse_us_time
from feedline.operators.compute_once import compute_once

# The 22 CSV fields of an incident record, in file order, with their rule:
#   required  - a bad value rejects the record
#   default   - a bad or empty value is replaced
#   text      - kept exactly as written (untrimmed, '' when empty)
CRIME_FIELDS = [
    ("id", "int", "required"),
    ("case_number", "string", "text"),
    ("date", "timestamp_ntz", "default"),
    ("block", "string", "text"),
    ("iucr", "string", "text"),
    ("primary_type", "string", "text"),
    ("description", "string", "text"),
    ("location_description", "string", "text"),
    ("arrest", "boolean", "required"),
    ("domestic", "boolean", "required"),
    ("beat", "string", "text"),
    ("district", "string", "text"),
    ("ward", "smallint", "default"),
    ("community_area", "string", "text"),
    ("fbi_code", "string", "text"),
    ("x_coordinate", "double", "default"),
    ("y_coordinate", "double", "default"),
    ("year", "int", "required"),
    ("updated_on", "timestamp_ntz", "required"),
    ("latitude", "double", "default"),
    ("longitude", "double", "default"),
    ("location", "string", "text"),
]

CRIME_COLUMNS = [name for name, _, _ in CRIME_FIELDS]

# Columns of the crimes table: the record plus its load time.
CRIMES_TABLE_COLUMNS = CRIME_COLUMNS + ["created_at"]

# Reject reasons in the order the rules are checked.
CRIME_REJECT_REASONS = [
    "null_body",
    "not_csv",
    "too_few_fields",
    "bad_id",
    "bad_arrest",
    "bad_domestic",
    "bad_year",
    "bad_updated_on",
    "ward_range",
]

N_FIELDS = len(CRIME_FIELDS)
WARD_DEFAULT = -1
COORDINATE_DEFAULT = 0.0
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

# Spellings of arrest and domestic that are read as true or false, whatever their case.
BOOLEAN_WORDS = {"true": True, "false": False}
LENIENT_BOOLEAN_WORDS = BOOLEAN_WORDS | {"y": True, "yes": True, "t": True, "1": True, "n": False, "no": False, "f": False, "0": False}

INT_TEXT = r"\A[+-]?[0-9]+\z"
DOUBLE_TEXT = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _strict_int(text: Column) -> Column:
    """Signed decimal digits within the int range, else null (no trimming)."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def _strict_bool(text: Column, words: Mapping[str, bool]) -> Column:
    low = F.lower(text)
    return F.when(low.isin([w for w, value in words.items() if value]), F.lit(True)).when(
        low.isin([w for w, value in words.items() if not value]), F.lit(False)
    )


def _strict_double(text: Column) -> Column:
    return F.when(text.rlike(DOUBLE_TEXT), text.try_cast("double"))


def parse_crime_lines(
    df: DataFrame, line_col: str = "line", now: Column | None = None, *, location_from: str = "location",
    boolean_words: Mapping[str, bool] = BOOLEAN_WORDS,
) -> DataFrame:
    """Add the 22 typed crime columns, ``date_defaulted``, ``created_at`` and ``reject_reason``.

    ``line`` is the decoded message text (null for a null body).  ``now`` is the
    clock used for a bad ``date`` and for ``created_at``; it defaults to the
    current time.  Typed columns are null on rejected rows.  By default
    ``location`` holds the parsed location field; ``location_from=
    "location_description"`` stores the location description there instead,
    as older loads of the crimes table did.  ``boolean_words`` are the lower-case
    spellings accepted for ``arrest`` and ``domestic``.
    """
    now = as_utc_ntz(F.current_timestamp()) if now is None else now
    line = F.col(line_col)
    # Split and validate each line once; columns that a job does not use are never built.
    staged = df.withColumn("_fields", leading_fields(line, N_FIELDS))

    def f(name: str) -> Column:
        return F.col("_fields")[CRIME_COLUMNS.index(name)]

    checked = {
        "id": _strict_int(f("id")),
        "arrest": _strict_bool(f("arrest"), boolean_words),
        "domestic": _strict_bool(f("domestic"), boolean_words),
        "year": _strict_int(f("year")),
        "updated_on": parse_us_time(f("updated_on")),
        "ward": F.coalesce(_strict_int(f("ward")), F.lit(WARD_DEFAULT)),
    }
    staged = staged.select("*", *[value.alias("_t_" + name) for name, value in checked.items()])

    def t(name: str) -> Column:
        return F.col("_t_" + name)

    reason = (
        F.when(line.isNull(), F.lit("null_body"))
        # A record with 22 leading fields is well-formed, so the full CSV check
        # only runs on lines that failed the split.
        .when(F.col("_fields").isNull() & ~is_csv_record(line), F.lit("not_csv"))
        .when(F.col("_fields").isNull(), F.lit("too_few_fields"))
        .when(t("id").isNull(), F.lit("bad_id"))
        .when(t("arrest").isNull(), F.lit("bad_arrest"))
        .when(t("domestic").isNull(), F.lit("bad_domestic"))
        .when(t("year").isNull(), F.lit("bad_year"))
        .when(t("updated_on").isNull(), F.lit("bad_updated_on"))
        .when(~t("ward").between(SMALLINT_MIN, SMALLINT_MAX), F.lit("ward_range"))
    )
    decided = compute_once(staged.withColumn("reject_reason", reason))
    dated = parse_us_time(f("date"))

    def typed(name: str) -> Column:
        if name in checked:
            return t(name)
        if name == "date":
            return F.coalesce(dated, now)
        if name in ("x_coordinate", "y_coordinate", "latitude", "longitude"):
            return F.coalesce(_strict_double(f(name)), F.lit(COORDINATE_DEFAULT))
        return f(location_from if name == "location" else name)

    ok = F.col("reject_reason").isNull()
    return decided.select(
        *df.columns,
        *[F.when(ok, typed(name).cast(dtype)).alias(name) for name, dtype, _ in CRIME_FIELDS],
        F.when(ok, dated.isNull()).alias("date_defaulted"),
        now.alias("created_at"),
        "reject_reason",
    )


def crime_message_records(messages: DataFrame, clock: str | None = "msg_ts") -> DataFrame:
    """Parse captured crime messages (``msg_partition, msg_offset, msg_ts, value``).

    The clock is the broker time of each message unless ``clock`` is None, in
    which case it is the current time.  Returns the message key, ``accepted``,
    ``raw`` (the decoded body, ``wat`` for a null body), the typed columns,
    ``date_defaulted``, ``created_at``, ``reject_reason`` and ``msg_ts`` (zoneless).
    """
    decoded = messages.select(
        "msg_partition",
        "msg_offset",
        as_utc_ntz(F.col("msg_ts")).alias("msg_ts"),
        utf8_text(F.col("value")).alias("line"),
    )
    now = F.col("msg_ts") if clock else None
    parsed = parse_crime_lines(decoded, "line", now)
    return parsed.select(
        "msg_partition",
        "msg_offset",
        F.col("reject_reason").isNull().alias("accepted"),
        F.coalesce(F.col("line"), F.lit(NULL_BODY_TEXT)).alias("raw"),
        *CRIME_COLUMNS,
        "date_defaulted",
        "created_at",
        "reject_reason",
        "msg_ts",
    )


def accepted(records: DataFrame) -> DataFrame:
    """Rows that passed every rule."""
    return records.where(F.col("reject_reason").isNull())


def rejected(records: DataFrame) -> DataFrame:
    """Rows that broke a rule."""
    return records.where(F.col("reject_reason").isNotNull())


def fail_on_rejects(records: DataFrame) -> DataFrame:
    """Raise if any record was rejected; otherwise return ``records`` unchanged.

    For loads that must stop on the first bad line instead of dead-lettering
    it.  The check runs one job that stops at the first rejected row.
    """
    first = rejected(records).select("reject_reason").limit(1).collect()
    if first:
        raise ValueError(f"rejected crime record: {first[0][0]}")
    return records


def crime_rows(records: DataFrame) -> DataFrame:
    """The 23 columns of the crimes table, in table order."""
    return accepted(records).select(*CRIMES_TABLE_COLUMNS)


def dead_letters(records: DataFrame) -> DataFrame:
    """Rejected input as ``(failure, created_at)`` rows of a failures table."""
    return rejected(records).select(F.col("raw").alias("failure"), "created_at")
