"""Learned summaries: hot-spot clusters, arrest scoring, log templates, anomalies.

All four run as distributed Spark jobs: Spark ML for k-means and logistic
regression, and grouped aggregates for template mining and anomaly scores.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.bytes_profile import all_byte_counts
from feedline.functions.text import utf8_length
from feedline.plans import crime_feed as CF
from feedline.plans import log_feed as LF
from feedline.session import ensure_checkpoint_dir
from feedline.sinks.tables import save_table

SEED = 42


def _located(df: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return df.where(~((lat == 0.0) & (lon == 0.0)) & CF.finite(lat) & CF.finite(lon))


def crime_hotspot_clusters(spark: SparkSession, tables_dir: str, k: int = 8, max_iter: int = 20) -> DataFrame:
    """Group current incidents' coordinates into ``k`` clusters with k-means.

    Spark ML runs k-means|| seeding and Lloyd iterations as distributed
    passes; only the ``k`` centres travel between passes.  One row per
    cluster: centre, incidents, arrests and mean distance to the centre (degrees).
    """
    cur = _located(CF.current_versions(spark, tables_dir)).select("id", "latitude", "longitude", "arrest")
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(cur)
    model = KMeans(k=k, maxIter=max_iter, seed=SEED, featuresCol="features", predictionCol="cluster").fit(points)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_latitude double, center_longitude double",
    )
    assigned = model.transform(points).join(F.broadcast(centres), "cluster")
    dist = F.sqrt(
        (F.col("latitude") - F.col("center_latitude")) ** 2 + (F.col("longitude") - F.col("center_longitude")) ** 2
    )
    return assigned.groupBy("cluster", "center_latitude", "center_longitude").agg(
        F.count(F.lit(1)).alias("crimes"),
        F.count(F.when(F.col("arrest"), 1)).alias("arrests"),
        F.avg(dist).alias("mean_distance"),
    )


ARREST_CATEGORIES = ["primary_type", "iucr", "fbi_code", "description", "location_description", "district"]
HASHED_FEATURES = 1 << 14


def arrest_prediction(spark: SparkSession, tables_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Train on current incidents with ``id % 5 != 0`` and score the rest.

    Features: offence and place categories, domestic flag, hour of day, weekday,
    month and coordinates; the label is the arrest flag.  Texts are hashed
    to a fixed number of features, so their distinct values are never gathered.
    Logistic regression trains with distributed gradient passes.  Returns
    ``id, arrest_probability`` for the held-out incidents.
    """
    cur = CF.current_versions(spark, tables_dir)
    data = cur.select(
        "id",
        F.col("arrest").cast("double").alias("label"),
        *[F.col(c) for c in ARREST_CATEGORIES],
        F.col("domestic").cast("double").alias("domestic_f"),
        F.hour("date").cast("double").alias("hour_f"),
        F.dayofweek("date").cast("double").alias("weekday_f"),
        F.month("date").cast("double").alias("month_f"),
        F.col("latitude").alias("lat_f"),
        F.col("longitude").alias("lon_f"),
    ).fillna(0.0, subset=["lat_f", "lon_f"])
    numbers = ["domestic_f", "hour_f", "weekday_f", "month_f", "lat_f", "lon_f"]
    hasher = FeatureHasher(inputCols=ARREST_CATEGORIES + numbers, outputCol="features", numFeatures=HASHED_FEATURES)
    ensure_checkpoint_dir(spark)
    hashed = hasher.transform(data).select("id", "label", "features").checkpoint()
    held = F.pmod(F.col("id"), F.lit(holdout_mod)) == 0
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0, labelCol="label", featuresCol="features")
    scored = lr.fit(hashed.where(~held)).transform(hashed.where(held))
    return scored.select("id", vector_to_array("probability")[1].alias("arrest_probability"))


# Variable parts of log lines, masked before templates are mined.  Order
# matters: wider shapes first.
LOG_MASKS = [
    (r"\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b", "<UUID>"),
    (r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:[.,]\d+)?Z?", "<TS>"),
    (r"\b(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +\d{1,2} \d{2}:\d{2}:\d{2}\b", "<TS>"),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}\b", "<IP>"),
    (r"\b0x[0-9a-fA-F]+\b", "<HEX>"),
    (r'"(?:[^"\\]|\\.)*"', '"<STR>"'),
    (r"(?<![A-Za-z])[-+]?\d+(?:\.\d+)?", "<NUM>"),
]
WILDCARD = "<*>"


def mask_line(line: Column) -> Column:
    """A log line with UUIDs, times, addresses, hex, strings and numbers masked."""
    out = line
    for pattern, token in LOG_MASKS:
        out = F.regexp_replace(out, pattern, token)
    return out


def log_template_clusters(spark: SparkSession, tables_dir: str, max_values: int = 8) -> DataFrame:
    """Mine message templates from decoded lines and count lines per template and source.

    Drain-style: after masking variables, lines are grouped by token count and
    first fixed token (the one after a time, say); within a group, a token position holding more than
    ``max_values`` distinct tokens (estimated with HyperLogLog), or distinct
    tokens on more than half of the group's lines, is a variable and becomes
    ``<*>``.  Equal masked lines are counted first and these counts are stored, so
    each payload is unpacked once.  Only per-(group, position) counts are
    aggregated, so no group of lines is ever gathered in one task.
    """
    acc = LF.accepted_logs(spark, tables_dir).select("source", "line")
    tok = acc.select(
        "source", F.split(F.trim(mask_line(F.col("line"))), r"\s+").alias("tokens")
    ).withColumn("tokens", F.when(F.col("tokens") == F.array(F.lit("")), F.array()).otherwise(F.col("tokens")))
    tok = save_table(tok.groupBy("source", "tokens").agg(F.count(F.lit(1)).alias("lines")), "masked-lines")
    fixed = F.filter("tokens", lambda t: ~t.contains("<"))
    tok = tok.withColumn("n_tokens", F.size("tokens")).withColumn("head", F.coalesce(F.try_element_at(fixed, F.lit(1)), F.lit("")))
    spread = (
        tok.select("n_tokens", "head", "lines", F.posexplode("tokens").alias("pos", "token"))
        .groupBy("n_tokens", "head", "pos")
        .agg(F.approx_count_distinct("token", 0.05).alias("values"), F.sum("lines").alias("lines"))
        .where((F.col("values") > max_values) | ((F.col("values") >= 2) & (F.col("values") * 2 > F.col("lines"))))
        .groupBy("n_tokens", "head")
        .agg(F.collect_set("pos").alias("variable"))
    )
    tagged = tok.join(spread, ["n_tokens", "head"], "left").withColumn(
        "variable", F.coalesce(F.col("variable"), F.array().cast("array<int>"))
    )
    template = F.array_join(
        F.transform("tokens", lambda t, i: F.when(F.array_contains("variable", i), F.lit(WILDCARD)).otherwise(t)),
        " ",
    )
    counted = tagged.select("source", template.alias("template"), "lines").groupBy("template", "source").agg(F.sum("lines").alias("lines"))
    return counted.select(F.xxhash64("template").alias("template_id"), "template", "source", "lines")


def log_anomaly_scores(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Score each source-hour against that source's usual hours.

    Features per (source, ingestion hour): line count, share of ERROR/FATAL
    lines, mean line bytes, and how far the payloads' byte profile lies from
    the source's own (chi-square per byte of payload).  Each is turned into a
    z-score against the mean and standard deviation of the source's hours;
    ``score`` is the largest absolute z-score and ``anomalous`` marks scores
    above ``threshold``.
    """
    ensure_checkpoint_dir(spark)
    hour = F.date_trunc("hour", "ingested").alias("hour")
    lv = LF.leveled_logs(spark, tables_dir).withColumn("profile", all_byte_counts(F.col("character_map")))
    hours = lv.groupBy("source", hour).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("level").isin("ERROR", "FATAL").cast("double")).alias("error_share"),
        F.avg(utf8_length(F.col("line")).cast("double")).alias("mean_bytes"),
        F.array(*[F.sum(F.col("profile")[i]) for i in range(256)]).alias("counts"),
    ).checkpoint()
    usual = hours.groupBy("source").agg(F.array(*[F.sum(F.col("counts")[i]) for i in range(256)]).alias("usual"))

    def total(counts: str) -> Column:
        return F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n).cast("double")

    compared = hours.join(usual, "source").withColumn("size", total("counts")).withColumn("share", F.col("size") / F.greatest(total("usual"), F.lit(1.0)))
    terms = F.zip_with("counts", "usual", lambda n, u: F.when(u > 0, F.pow(n - u * F.col("share"), F.lit(2.0)) / F.greatest(u * F.col("share"), F.lit(1e-9))).otherwise(0.0))
    shift = F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / F.greatest("size", F.lit(1.0))
    hourly = compared.select("source", "hour", "lines", "error_share", "mean_bytes", shift.alias("profile_shift")).checkpoint()
    feats = ["lines", "error_share", "mean_bytes", "profile_shift"]
    stats = hourly.groupBy("source").agg(
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in feats],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}_sd") for c in feats],
    )
    joined = hourly.join(stats, "source")

    def z(c: str) -> Column:
        sd = F.col(f"{c}_sd")
        return F.when(sd > 0, (F.col(c).cast("double") - F.col(f"{c}_mean")) / sd).otherwise(F.lit(0.0))

    scored = joined.select(
        "source", "hour", "lines", "error_share", "mean_bytes",
        z("lines").alias("volume_z"), z("error_share").alias("error_z"), z("mean_bytes").alias("bytes_z"),
        z("profile_shift").alias("profile_z"),
    )
    score = F.greatest(F.abs("volume_z"), F.abs("error_z"), F.abs("bytes_z"), F.abs("profile_z"))
    return scored.withColumn("score", score).withColumn("anomalous", F.col("score") > threshold)
