"""Shared folders, job folders, and the command-line runner."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from ledgerlens import __main__ as cli
from ledgerlens.plans import jobs
from ledgerlens.session import job_dir, shared_dir


def test_job_dir_is_stable_and_separate(spark):
    a = job_dir(spark, "load_invoice_fact", "/data/ap")
    assert a == job_dir(spark, "load_invoice_fact", "/data/ap")
    assert a != job_dir(spark, "load_invoice_fact", "/data/other")
    assert a != job_dir(spark, "merge_invoice_feed", "/data/ap")
    assert a.startswith(shared_dir(spark))


def test_cli_writes_a_job_result(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = f"{scratch}/aging"
    cli.main(["invoice_aging", tables, out, "--as-of", "2025-01-01"])
    written = spark.read.parquet(out)
    assert written.count() == jobs.invoice_aging(spark, tables, as_of="2025-01-01").count()


def test_vendor_segments_are_separated(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    seg = jobs.vendor_payment_segments(spark, tables)
    spend = F.coalesce(F.col("spend").cast("double"), F.lit(0.0))
    x = seg.select("segment", (F.signum(spend) * F.log1p(F.abs(spend))).alias("a"),
                   F.log1p(F.col("invoice_count").cast("double")).alias("b"),
                   F.coalesce("avg_days_to_pay", F.lit(0.0)).alias("c"),
                   F.coalesce("early_payment_rate_pct", F.lit(0.0)).alias("e"))
    v = VectorAssembler(inputCols=["a", "b", "c", "e"], outputCol="raw").transform(x)
    v = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True) \
        .fit(v).transform(v)
    score = ClusteringEvaluator(predictionCol="segment", featuresCol="features").evaluate(v)
    assert score >= 0.25
