"""Incidents over time: what revisions changed, repeats close by, and years compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions.times import MICROS_PER_DAY, epoch_micros, from_epoch_micros
from feedline.operators import crimes as C
from feedline.operators.ordered import with_previous
from feedline.operators.versions import latest_versions
from feedline.plans import crime_export as E
from feedline.plans import crime_feed as CF
from feedline.session import ensure_checkpoint_dir, output_dir
from feedline.sinks.tables import load_id, read_back, save_table, write_batch
from feedline.sources.messages import MESSAGE_KEY


def crime_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted revision of an incident in order, with the columns it changed.

    A replay that alters nothing, and the first revision, have an empty
    ``changed``.  Two dates that were both filled in for lack of a valid one
    count as equal.
    """
    compared = C.CRIME_COLUMNS[1:]
    rows = CF.accepted_messages(spark, tables_dir).select(*MESSAGE_KEY, "msg_ts", *C.CRIME_COLUMNS, "created_at", "date_defaulted")
    ordered = with_previous(rows, "id", CF.VERSION_ORDER, [*compared, "date_defaulted"])
    before = F.col("previous")

    def differs(name: str) -> Column:
        other = ~F.col(name).eqNullSafe(before[name])
        return other & ~(F.col("date_defaulted") & before["date_defaulted"]) if name == "date" else other

    names = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in compared]))
    changed = F.when(before.isNull(), F.array().cast("array<string>")).otherwise(names)
    return ordered.select("id", F.col("place").cast("int").alias("revision"), changed.alias("changed"), *MESSAGE_KEY, *compared, "created_at")


def _cell(value: Column, width: float) -> Column:
    """Number of the ``width``-wide strip holding a coordinate; strips far off the map share one."""
    return F.floor(F.greatest(F.least(value / F.lit(width), F.lit(1e15)), F.lit(-1e15)))


def placed_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, primary_type, date, x, y`` of current incidents with a date and a place of their own."""
    cur = CF.current_versions(spark, tables_dir, extra=["date_defaulted"])
    x, y = F.col("x_coordinate"), F.col("y_coordinate")
    placed = cur.where(~F.col("date_defaulted") & (x != 0.0) & (y != 0.0) & CF.finite(x) & CF.finite(y))
    return placed.select("id", "primary_type", "date", x.alias("x"), y.alias("y"))


def _cells_around(places: DataFrame) -> DataFrame:
    """Each row once for its own cell and once for each of the eight around it."""
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    spread = places.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
    return spread.withColumn("cx", F.col("cx") + F.col("dx")).withColumn("cy", F.col("cy") + F.col("dy")).drop("dx", "dy")


def _near(max_feet: float) -> Column:
    return (F.col("x") - F.col("qx")) ** 2 + (F.col("y") - F.col("qy")) ** 2 <= F.lit(float(max_feet) ** 2)


def _pairwise_forerunners(asked: DataFrame, seen: DataFrame, max_feet: float, reach: int) -> DataFrame:
    """Counts of ``seen`` that precede each of ``asked``, compared one by one within a cell and period."""
    seen = _cells_around(seen).select(
        "primary_type", "cx", "cy", F.explode(F.array("period", F.col("period") + 1)).alias("period"),
        F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("at").alias("seen_at"), "n",
    )
    before = F.col("seen_at").between(F.col("at") - reach, F.col("at") - 1)
    pairs = asked.drop("n").join(seen, ["primary_type", "cx", "cy", "period"]).where(_near(max_feet) & before)
    return pairs.select("primary_type", "x", "y", "at", F.col("n").alias("before"), F.col("seen_at").alias("last"))


def _crowd_forerunners(counts: DataFrame, max_feet: float, reach: int) -> DataFrame:
    """Counts of ``counts`` that precede each of them, summed over a sliding time range per pair of places.

    A pair costs one row per second of both histories, not one per pair of seconds.
    """
    spot = ["primary_type", "x", "y"]
    stay = [*spot, "cx", "cy", "period"]
    stays = counts.select(*stay).distinct()
    around = _cells_around(stays).select(
        "primary_type", "cx", "cy", F.col("x").alias("qx"), F.col("y").alias("qy"), F.explode(F.array("period", F.col("period") - 1)).alias("period"),
        F.col("period").alias("asked"),
    )
    pairs = stays.join(around, ["primary_type", "cx", "cy", "period"]).where(_near(max_feet)).select(*spot, "period", "qx", "qy", "asked")
    seen = pairs.join(counts, [*spot, "period"]).select(*spot, "qx", "qy", "asked", "at", "n")
    asking = counts.select("primary_type", F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("period").alias("asked"), "at")
    asking = pairs.drop("period").distinct().join(asking, ["primary_type", "qx", "qy", "asked"])
    asking = asking.select(*spot, "qx", "qy", "asked", "at", F.lit(None).cast("long").alias("n"))
    range_before = Window.partitionBy(*spot, "qx", "qy", "asked").orderBy("at").rangeBetween(-reach, -1)
    summed = seen.unionByName(asking).select(
        "primary_type", F.col("qx").alias("x"), F.col("qy").alias("y"), "at", "n", F.sum("n").over(range_before).alias("before"),
        F.max(F.when(F.col("n").isNotNull(), F.col("at"))).over(range_before).alias("last"),
    )
    return summed.where("n is null and before > 0").drop("n")


def crime_near_repeats(
    spark: SparkSession, tables_dir: str, max_feet: float = 1000.0, max_days: int = 14, crowd: int = 100
) -> DataFrame:
    """Incidents that follow an earlier one of the same type close by and within days.

    Incidents are first counted per type, place and second, and compared within
    cells of the map and periods of time.  Pairs are added up where they are
    found, so what is shuffled grows with the incidents, not with their pairs.
    Places with incidents at more than ``crowd`` different seconds of a period are
    compared with each other by sums over a sliding time range instead.
    """
    reach = max_days * MICROS_PER_DAY
    incidents = save_table(placed_incidents(spark, tables_dir).withColumn("at", epoch_micros(F.col("date"))), "incidents")
    spot = ["primary_type", "x", "y"]
    seconds = incidents.groupBy(*spot, "at").agg(F.count(F.lit(1)).alias("n")).select(
        "*", F.floor(F.col("at") / F.lit(reach)).alias("period"), _cell(F.col("x"), max_feet).alias("cx"), _cell(F.col("y"), max_feet).alias("cy")
    )
    in_period = F.count(F.lit(1)).over(Window.partitionBy(*spot, "period"))
    marked = save_table(seconds.withColumn("crowded", in_period > crowd), "incident-seconds")
    counts, single, crowded = (df.drop("crowded") for df in (marked, marked.where("not crowded"), marked.where("crowded")))
    found = (
        _pairwise_forerunners(counts, single, max_feet, reach)
        .unionByName(_pairwise_forerunners(single, crowded, max_feet, reach))
        .unionByName(_crowd_forerunners(crowded, max_feet, reach))
        .groupBy(*spot, "at").agg(F.sum("before").alias("forerunners"), F.max("last").alias("last"))
    )
    return incidents.join(found, [*spot, "at"]).select(
        "id", "primary_type", "date", "forerunners", from_epoch_micros(F.col("last")).alias("last_forerunner")
    )


def crime_year_over_year(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Monthly incidents per district and type beside those of the year before.

    The export archive is loaded into a crimes table first and the topic's
    records are appended to it.  The latest revision of an incident counts,
    a message before an archive line of the same update time.
    """
    out = output_dir(spark, "crimes_table", out_dir)
    ensure_checkpoint_dir(spark)
    columns = [*C.CRIMES_TABLE_COLUMNS, "date_defaulted", "msg_ts", *MESSAGE_KEY, "file_name", "line_no"]

    def load(rows: DataFrame, source: str) -> DataFrame:
        types = {"msg_ts": "timestamp_ntz", "msg_partition": "int", "msg_offset": "bigint", "file_name": "string", "line_no": "bigint"}
        rows = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(types[c]).alias(c) for c in columns])
        write_batch(rows, out, load_id(f"{tables_dir}/{source}"))
        return rows

    load(C.accepted(E.export_records(spark, tables_dir, now)), "crime_export")
    written = load(CF.accepted_messages(spark, tables_dir), "crime_feed")
    table = read_back(written, out).withColumn("from_topic", F.col("msg_partition").isNotNull())
    order = ["updated_on", "from_topic", "msg_ts", *MESSAGE_KEY, "file_name", "line_no"]
    latest = latest_versions(table, "id", order, ["district", "primary_type", "date", "date_defaulted"])
    month = F.trunc(F.col("date").cast("date"), "month")
    monthly = (
        latest.where(~F.col("date_defaulted")).groupBy("district", "primary_type", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    last_month = monthly.agg(F.max("month").cast("string")).first()[0]
    none = F.lit(0).cast("long")
    key = ["district", "primary_type"]
    both = monthly.select(*key, "month", F.col("n").alias("crimes"), none.alias("year_before")).unionByName(
        monthly.select(*key, F.add_months("month", 12).alias("month"), none.alias("crimes"), F.col("n").alias("year_before"))
    )
    compared = both.where(F.col("month") <= F.lit(last_month).cast("date")).groupBy(*key, "month").agg(
        F.sum("crimes").alias("crimes"), F.sum("year_before").alias("year_before")
    )
    change = (F.col("crimes") - F.col("year_before")).cast("double") / F.col("year_before")
    return compared.withColumn("change", F.when(F.col("year_before") != 0, change))
