"""Series of incidents: chains of one type that follow each other closely in place and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.times import MICROS_PER_DAY, epoch_micros, from_epoch_micros
from feedline.operators.components import components
from feedline.plans.crime_history import placed_incidents
from feedline.sinks.tables import save_table

#: Neighbouring cells, each pair of cells once.
_AROUND = [(dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)]


def _square(value: Column, max_feet: float) -> Column:
    """Number of the strip that holds a coordinate; two strips cross in a square whose corners are near each other.

    Beyond any map each coordinate is a strip of its own.
    """
    return F.when(F.abs(value) >= F.lit(max_feet * 2.0**40), value).otherwise(F.rint(value / F.lit(0.7 * max_feet))) + F.lit(0.0)


def link_series(incidents: DataFrame, max_feet: float = 1000.0, max_days: int = 14) -> DataFrame:
    """Incidents of series of two or more; ``incidents`` has ``id, primary_type, x, y, at`` (microseconds).

    Two incidents of a type are linked when they lie at most ``max_feet`` and
    ``max_days`` apart; chains of links make a series.  All incidents of one
    square and one period are near each other, so they count as one group from
    the start.  Links are then looked for between groups only: through time by
    their first and last incident, and across squares by the first and last
    incident of each place.  So a crowded place costs one row per period.
    """
    reach = int(max_days * MICROS_PER_DAY)
    width = F.lit(reach + 1)
    located = incidents.select(
        "*", _square(F.col("x"), max_feet).alias("cx"), _square(F.col("y"), max_feet).alias("cy"),
        F.call_function("div", F.col("at") - F.pmod("at", width), width).alias("period"),
    )
    group = ["primary_type", "cx", "cy", "period"]
    span = [F.min("at").alias("first"), F.max("at").alias("last")]
    groups = save_table(located.groupBy(*group).agg(F.min("id").cast("long").alias("node"), F.count(F.lit(1)).alias("n"), *span), "groups")
    later = groups.select(*group[:3], (F.col("period") - 1).alias("period"), F.col("node").alias("b"), F.col("first").alias("next"))
    through_time = groups.join(later, group).where(F.col("next") - F.col("last") <= reach).select(F.col("node").alias("a"), "b")

    stays = save_table(located.groupBy(*group, "x", "y").agg(*span).join(groups.select(*group, "node"), group), "stays")
    steps = F.array(*[F.struct(F.lit(float(dx)).alias("dx"), F.lit(float(dy)).alias("dy"), F.lit(t).alias("dt")) for dx, dy in _AROUND for t in (-1, 0, 1)])
    around = stays.withColumn("step", F.explode(steps)).select(
        "primary_type", (F.col("cx") + F.col("step.dx")).alias("cx"), (F.col("cy") + F.col("step.dy")).alias("cy"),
        (F.col("period") + F.col("step.dt")).alias("period"),
        F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("first").alias("q_first"), F.col("last").alias("q_last"), F.col("node").alias("b"),
    )
    near = (F.col("x") - F.col("qx")) ** 2 + (F.col("y") - F.col("qy")) ** 2 <= F.lit(float(max_feet) ** 2)
    soon = F.greatest(F.col("q_first") - F.col("last"), F.col("first") - F.col("q_last")) <= reach
    across = stays.join(around, group).where(near & soon).select(F.col("node").alias("a"), "b")

    roots = components(through_time.unionAll(across)).withColumnRenamed("root", "series")
    named = save_table(groups.join(roots, "node", "left").withColumn("series", F.coalesce("series", "node")), "named")
    series = named.groupBy("series").agg(F.sum("n").alias("incidents"), F.min("first").alias("first"), F.max("last").alias("last")).where("incidents > 1")
    members = located.select("id", *group).join(named.select(*group, "series"), group)
    return members.join(series, "series").select(
        "id", F.col("series").cast("int").alias("series_id"), "primary_type", "incidents",
        from_epoch_micros(F.col("first")).alias("first_date"), from_epoch_micros(F.col("last")).alias("last_date"),
    )


def crime_series(spark: SparkSession, tables_dir: str, max_feet: float = 1000.0, max_days: int = 14) -> DataFrame:
    """Current incidents that belong to a series, with the series' size and dates.

    A series is named for its least incident id.  Incidents without a date or
    place of their own belong to none.
    """
    incidents = placed_incidents(spark, tables_dir).select("id", "primary_type", "x", "y", epoch_micros(F.col("date")).alias("at"))
    return link_series(save_table(incidents, "incidents"), max_feet, max_days)
