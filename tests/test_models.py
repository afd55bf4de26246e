"""Learned summaries: held-out accuracy and whole-input coverage."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_root
from feedline.plans import crime_feed, log_feed, models
from test_history import log_feed_of


def test_arrest_prediction_auc_on_held_out_ids(spark):
    tables = os.path.join(data_root(), "sf0.1")
    scores = models.arrest_prediction(spark, tables)
    truth = crime_feed.current_versions(spark, tables).select("id", F.col("arrest").cast("double").alias("label"))
    joined = scores.join(truth, "id")
    n = joined.count()
    held = truth.where(F.pmod("id", F.lit(5)) == 0).count()
    assert n == held and n >= 500
    assert joined.where((F.col("arrest_probability") < 0) | (F.col("arrest_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="arrest_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_hotspot_clusters_cover_located_incidents(spark, sf001):
    clusters = models.crime_hotspot_clusters(spark, sf001, k=5)
    assert clusters.count() == 5
    located = models._located(crime_feed.current_versions(spark, sf001)).count()
    assert clusters.agg(F.sum("crimes")).first()[0] == located


def test_templates_cover_every_line(spark, sf001):
    templates = models.log_template_clusters(spark, sf001)
    assert templates.agg(F.sum("lines")).first()[0] == log_feed.accepted_logs(spark, sf001).count()
    assert templates.select("template_id", "source").distinct().count() == templates.count()


def test_anomaly_scores_one_row_per_source_hour(spark, sf001):
    scores = models.log_anomaly_scores(spark, sf001)
    hourly = log_feed.log_level_counts_hourly(spark, sf001).select("source", "hour").distinct().count()
    assert scores.count() == hourly
    assert scores.where(F.col("score") < 0).count() == 0


def test_known_templates_are_found(spark, scratch_dir):
    users = ["ann", "bo", "cy", "di", "ed", "flo", "gus", "hal", "ida", "jo", "kim", "lee"]
    lines = [f"2024-01-01T00:00:{i:02d}Z login of {u} took {i} ms" for i, u in enumerate(users)]
    lines += [f"Jan  {i + 1} 10:00:00 disk sda{i} is full" for i in range(5)] + ["2024-01-01 00:00:00 cache was cleared now then"] * 5
    tables = log_feed_of(spark, scratch_dir, [("app", i, line, f"k{i}") for i, line in enumerate(lines)])
    got = {r.template: r.lines for r in models.log_template_clusters(spark, tables).collect()}
    assert got == {"<TS> login of <*> took <NUM> ms": 12, "<TS> disk <*> is full": 5, "<TS> cache was cleared now then": 5}


def test_templates_are_mined_from_stored_counts(spark, sf0001):
    plan = models.log_template_clusters(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "unpack" not in plan


def test_odd_hours_stand_out(spark, scratch_dir):
    usual = [("app", 3600 * h + i, f"INFO request {i} served", f"{h}-{i}") for h in range(30) for i in range(4)]
    busy = [("app", 3600 * 30 + i, f"INFO request {i % 4} served", f"busy-{i}") for i in range(60)]
    failing = [("app", 3600 * 31 + i, f"ERROR request {i} failed", f"failing-{i}") for i in range(4)]
    tables = log_feed_of(spark, scratch_dir, usual + busy + failing)
    odd = models.log_anomaly_scores(spark, tables).where("anomalous").orderBy("hour").collect()
    assert [(r.lines, r.error_share) for r in odd] == [(60, 0.0), (4, 1.0)]
    assert odd[0].volume_z > 3 and odd[1].error_z > 3
