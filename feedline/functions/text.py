"""Column expressions for bytes-to-text work.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a message whose value is null.
NULL_BODY_TEXT = "wat"

NUL = "\u0000"


def utf8_text(value: Column) -> Column:
    """Decode a binary column as UTF-8; each invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when a binary column holds valid UTF-8 (null stays null)."""
    return F.is_valid_utf8(value.cast("string"))


def strip_nul(text: Column) -> Column:
    """Remove every NUL character."""
    return F.replace(text, F.lit(NUL), F.lit(""))


def utf8_length(text: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(text)
