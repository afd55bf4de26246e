"""Copies of the log records for people who may not see who made a request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.plans.log_feed import REQUEST_LINE, accepted_logs
from feedline.session import output_dir
from feedline.sinks.tables import write_time_partitioned

_NUMBER = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
ADDRESS = rf"{_NUMBER}(?:\.{_NUMBER}){{3}}"
COPY_COLUMNS = ["msg_partition", "msg_offset", "source", "ingested", "processed", "line"]


def pseudonym(kind: str, text: Column, secret: str) -> Column:
    """``kind-`` and a code that is the same for equal texts and tells nothing without the secret."""
    return F.concat(F.lit(f"{kind}-"), F.substring(F.sha2(F.concat(F.lit(secret), text), 256), 1, 16))


def hide_addresses(text: Column, secret: str) -> Column:
    """Replace every IPv4 address that is not part of a longer run of digits and dots, dots at its ends aside."""

    def replaced(piece: Column) -> Column:
        address = F.trim(piece, F.lit("."))
        before = F.regexp_extract(piece, r"\A\.*", 0)
        after = F.regexp_extract(piece, r"\.*\z", 0)
        return F.when(address.rlike(rf"\A{ADDRESS}\z"), F.concat(before, pseudonym("ip", address, secret), after)).otherwise(piece)

    pieces = F.regexp_extract_all(text, F.lit("[0-9.]+|[^0-9.]+"), F.lit(0))
    return F.when(text.rlike(ADDRESS), F.array_join(F.transform(pieces, replaced), "")).otherwise(text)


def hide_people(line: Column, secret: str) -> Column:
    """A log line with the user of a request and all client addresses replaced by pseudonyms."""
    start = F.regexp_extract(line, r"\A[^ ]+ [^ ]+ ", 0)
    user = F.split_part(line, F.lit(" "), F.lit(3))
    rest = F.substr(line, F.length(start) + F.length(user) + 1)
    named = line.rlike(REQUEST_LINE) & (user != "-")
    return F.when(named, F.concat(hide_addresses(start, secret), pseudonym("user", user, secret), hide_addresses(rest, secret))).otherwise(
        hide_addresses(line, secret)
    )


def logs_pseudonymised_copy(spark: SparkSession, tables_dir: str, secret: str = "example", out_dir: str | None = None) -> DataFrame:
    """Write the accepted log messages, users and addresses replaced, as a table of their own; return it.

    Give a secret of your own, and the same one each time if copies are to be compared.
    """
    out = output_dir(spark, "logs_pseudonymised", out_dir)
    rows = accepted_logs(spark, tables_dir).withColumn("line", hide_people(F.col("line"), secret)).select(*COPY_COLUMNS)
    return write_time_partitioned(rows, out, "processed", sort_within=["source", "processed"]).select(*COPY_COLUMNS)
