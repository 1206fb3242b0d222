"""Streams stopped and restarted part-way end with the same result as the batch jobs."""

from __future__ import annotations

import datetime
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import jobs, reports as R
from ledgerlens.sources import read_approval_log
from ledgerlens.streaming import approvals as SA
from ledgerlens.streaming import feed as SF


def _split(spark, src_dir, name, order, parts, scratch):
    """Write a source table as ``parts`` part files, in ``order``, under a staging folder."""
    raw = spark.read.parquet(f"{src_dir}/{name}.parquet")
    df = raw.withColumn("__o", F.col(order).cast("double"))
    bounds = df.approxQuantile("__o", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    files = []
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("__o") > lo)
        if hi is not None:
            cond = cond & (F.col("__o") <= hi)
        out = f"{scratch}/split/{name}/{i}"
        df.where(cond).drop("__o").coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/part-*.parquet")[0])
    return files


def _deliver(files, tables_dir, name):
    target = f"{tables_dir}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    for i, f in files:
        shutil.copyfile(f, f"{target}/part-{i:05d}.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture
def staged(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.01")
    tables = f"{scratch}/tables"
    os.makedirs(tables)
    shutil.copyfile(f"{src}/vendor_master.parquet", f"{tables}/vendor_master.parquet")
    feed_files = _split(spark, src, "invoice_feed", "record_id", 4, scratch)
    log_files = _split(spark, src, "approval_log", "logged_at", 3, scratch)
    return src, tables, list(enumerate(feed_files)), list(enumerate(log_files))


def test_approval_streams_survive_restarts(spark, staged, scratch):
    src, tables, _, log_files = staged
    outs = {n: f"{scratch}/out_{n}" for n in ("slo", "alerts")}

    def run():
        return (SA.stream_slo_compliance(spark, tables, outs["slo"], max_files_per_trigger=1),
                SA.stream_breach_alerts(spark, tables, outs["alerts"], max_files_per_trigger=1))

    _deliver(log_files[:1], tables, "approval_log")
    run()
    _deliver(log_files[1:], tables, "approval_log")
    slo, alerts = run()
    slo_again, alerts_again = run()
    log = read_approval_log(spark, src)
    assert _rows(slo) == _rows(R.slo_compliance(log)) == _rows(slo_again)
    assert alerts.count() == alerts.select("process_id").distinct().count()
    assert _rows(alerts) == _rows(alerts_again)
    whole = jobs.stream_breach_alerts(spark, src, f"{scratch}/whole_alerts")
    assert _rows(alerts) == _rows(whole)


def test_folders_are_read_once_and_late_files_count(spark, staged, scratch):
    src, tables, feed_files, log_files = staged
    _deliver(log_files, tables, "approval_log")
    total = spark.read.parquet(f"{src}/approval_log.parquet").count()
    counted = SA.stream_slo_compliance(spark, tables, f"{scratch}/slo").agg(F.sum("total_processes"))
    assert counted.first()[0] == total
    for part in (feed_files[-1:], feed_files[:-1]):  # the newest records arrive first
        _deliver(part, tables, "invoice_feed")
        volume = SF.stream_daily_feed_volume(spark, tables, f"{scratch}/volume")
    assert volume.agg(F.sum("records")).first()[0] == spark.read.parquet(f"{src}/invoice_feed.parquet").count()


def test_an_earlier_breach_that_arrives_late_alerts_once(spark, scratch):
    from ledgerlens import schema as S

    # Events made up for this test.
    def event(logged, days):
        row = dict.fromkeys(S.SOURCE_SCHEMAS["approval_log"].fieldNames())
        row |= {"process_id": "P1", "submitted_date": datetime.date(2024, 1, 1), "days_to_approve": days,
                "slo_target_days": 7, "logged_at": datetime.datetime(2024, 1, logged)}
        return spark.createDataFrame([row], S.SOURCE_SCHEMAS["approval_log"])

    target = f"{scratch}/late/approval_log.parquet"
    event(20, 3).write.parquet(target)
    assert SA.stream_breach_alerts(spark, f"{scratch}/late", f"{scratch}/out").count() == 0
    event(10, 30).write.mode("append").parquet(target)
    alerts = SA.stream_breach_alerts(spark, f"{scratch}/late", f"{scratch}/out").collect()
    assert [(r.process_id, r.days_to_approve) for r in alerts] == [("P1", 30)]


def test_a_replaced_file_is_read_afresh(spark, staged, scratch):
    src, tables, *_ = staged
    for rows in (200, 900):
        spark.read.parquet(f"{src}/approval_log.parquet").limit(rows).coalesce(1).write.parquet(f"{scratch}/r{rows}")
        shutil.copyfile(glob.glob(f"{scratch}/r{rows}/part-*")[0], f"{tables}/approval_log.parquet")
        assert SA.stream_slo_compliance(spark, tables).agg(F.sum("total_processes")).first()[0] == rows
