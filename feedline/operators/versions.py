"""Current state of keyed records that arrive in several revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(
    records: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    *,
    count_as: str | None = None,
    first_seen: tuple[str, str] | None = None,
) -> DataFrame:
    """One row per ``key`` (one or more columns) holding the columns of its greatest version.

    Versions are compared by the ``order`` columns, left to right.  This is a
    grouped ``max`` over a struct whose leading fields are the order columns,
    so Spark combines versions map-side before the shuffle: a key with a third
    of all rows still reaches its reducer as one partial row per map task,
    and no sort of the whole table is needed.

    ``count_as`` adds the number of versions; ``first_seen=(column, alias)``
    adds the least value of a column over all versions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    aggs = [best]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    if first_seen:
        aggs.append(F.min(first_seen[0]).alias(first_seen[1]))
    grouped = records.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col("_best")[c].alias(c) for c in list(order) + payload if c in columns]
    if count_as:
        out.append(F.col(count_as))
    if first_seen:
        out.append(F.col(first_seen[1]))
    return grouped.select(*out)
