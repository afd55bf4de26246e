"""Severity level of a log line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity words recognised in log lines; WARNING is reported as WARN.
LEVEL_WORDS = ["TRACE", "DEBUG", "INFO", "WARN", "WARNING", "ERROR", "FATAL"]
NO_LEVEL = "NONE"

# First whole word (bounded by non-letters or the line ends) among the level
# words, ignoring case.  WARNING is tried before WARN.
_LEVEL_PATTERN = r"(?i)(?<!\p{L})(TRACE|DEBUG|INFO|WARNING|WARN|ERROR|FATAL)(?!\p{L})"


def log_level(line: Column) -> Column:
    """Upper-cased level word of a line, WARNING as WARN, NONE when absent."""
    word = F.upper(F.regexp_extract(line, _LEVEL_PATTERN, 1))
    return (
        F.when(word == "", F.lit(NO_LEVEL))
        .when(word == "WARNING", F.lit("WARN"))
        .otherwise(word)
    )
