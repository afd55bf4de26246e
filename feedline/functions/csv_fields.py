"""Splitting CSV lines into fields with JVM regular expressions.

A line ends at its first unquoted CR or LF.  Fields are separated by commas;
a field is either unquoted (no comma, quote, CR or LF) or wrapped in double
quotes with embedded quotes doubled.  All patterns use possessive quantifiers
so they run in linear time on multi-kilobyte fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedline.functions.text import strip_nul

# One CSV field: a quoted field, or an unquoted run without , " CR LF.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'

# Start of line, any number of fields, then end of record (CR, LF or end of text).
_VALID_RECORD = r"\A" + FIELD + r"(?:," + FIELD + r")*+(?:[\r\n]|\z)"

# Field text followed by its separator; used on a record already validated.
_FIELD_TOKEN = r'("(?:[^"]++|"")*+"|[^,"]*+)(?:,|\z)'


def _leading_fields(n: int) -> str:
    """Pattern whose group 1 is the first ``n`` fields of a valid record."""
    return (
        r"\A(" + FIELD + r"(?:," + FIELD + r"){" + str(n - 1) + r"})"
        r"(?:," + FIELD + r")*+(?:[\r\n]|\z)"
    )


def is_csv_record(line: Column) -> Column:
    """True when the text up to its first unquoted CR/LF is well-formed CSV."""
    return line.rlike(_VALID_RECORD)


def leading_fields(line: Column, n: int) -> Column:
    """The first ``n`` fields as an array of unquoted strings with NULs removed.

    Null when the record is malformed or has fewer than ``n`` fields; extra
    fields are ignored.  Empty fields are ''.
    """
    # The first n fields hold n-1 commas, so a match is never empty and one
    # extraction both tests and captures.
    head = F.regexp_extract(line, _leading_fields(n), 1)
    raw = F.slice(F.regexp_extract_all(head, F.lit(_FIELD_TOKEN), 1), 1, n)
    fields = F.transform(raw, lambda f: strip_nul(_unquote(f)))
    return F.when(head != "", fields)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
