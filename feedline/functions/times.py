"""Strict timestamp parsing and time bucketing, independent of locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Incident times as the city export writes them: MM/dd/yyyy hh:mm:ss AM|PM.
US_TIME_PATTERN = r"\A(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)\z"

# Envelope ingest times: yyyy-MM-ddTHH:mm:ss.SSSZ.
ISO_MILLIS_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{3})Z\z"

MICROS_PER_DAY = 86_400_000_000


def _digits(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def parse_us_time(text: Column) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM`` into a zoneless timestamp, or null.

    The match is exact: two-digit fields, a four-digit year, a 12-hour clock
    from 01 to 12 and upper-case AM or PM.  Impossible dates (30 February) are
    null rather than clamped.  One pattern check validates the shape; fields
    are then cut at fixed positions.  Pass a column, not an expression, so the
    text is computed once.
    """
    ok = text.rlike(US_TIME_PATTERN)
    hour12 = _digits(text, 12, 2)
    pm = F.substring(text, 21, 2) == F.lit("PM")
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    minute = _digits(text, 15, 2)
    second = _digits(text, 18, 2)
    valid = ok & (_digits(text, 7, 4) >= 1) & hour12.between(1, 12) & (minute < 60) & (second < 60)
    ts = F.try_make_timestamp_ntz(
        _digits(text, 7, 4), _digits(text, 1, 2), _digits(text, 4, 2), hour24, minute, second
    )
    return F.when(valid, ts)


def parse_iso_millis(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSSZ`` into a zoneless UTC timestamp, or null."""
    ok = text.rlike(ISO_MILLIS_PATTERN)
    hour = _digits(text, 12, 2)
    minute = _digits(text, 15, 2)
    second = _digits(text, 18, 2)
    valid = ok & (_digits(text, 1, 4) >= 1) & (hour < 24) & (minute < 60) & (second < 60)
    whole = F.try_make_timestamp_ntz(
        _digits(text, 1, 4), _digits(text, 6, 2), _digits(text, 9, 2), hour, minute, second
    )
    return F.when(valid, F.timestamp_add("MILLISECOND", _digits(text, 21, 3), whole))


def as_utc_ntz(ts: Column) -> Column:
    """A session-zone timestamp as a zoneless value (exact in a UTC session)."""
    return ts.cast("timestamp_ntz")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts_ntz)


def from_epoch_micros(micros: Column) -> Column:
    """Zoneless timestamp ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def chunk_start(ts_ntz: Column, days: int = 7) -> Column:
    """Start of the ``days``-long interval holding ``ts_ntz``.

    Intervals are aligned to 1970-01-01 00:00 UTC; the result is zoneless.
    """
    width = F.lit(days * MICROS_PER_DAY)
    micros = epoch_micros(ts_ntz)
    return from_epoch_micros(micros - F.pmod(micros, width))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (zoneless inputs)."""
    return (epoch_micros(later) - epoch_micros(earlier)).cast("double") / F.lit(1_000_000.0)
