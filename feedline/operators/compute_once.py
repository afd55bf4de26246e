"""Keep expensive per-row results from being recomputed by later filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame) -> DataFrame:
    """Return ``df`` with its columns produced by a one-row generator.

    Catalyst pushes filters below projections and substitutes column
    definitions into them; for a parse of dozens of expressions that means
    evaluating the parse again inside the filter, once per use.  A
    filter cannot move below a generator that produces the columns it reads,
    so wrapping the row in ``inline(array(struct(...)))`` keeps each value
    computed exactly once while staying inside the JVM pipeline.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
