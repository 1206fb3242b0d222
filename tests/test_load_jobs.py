"""Load jobs write their tables, rerun to the same result, and stop in strict mode."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_invoice_load_rerun_replaces(spark, tables, scratch):
    first = _rows(jobs.load_invoice_fact(spark, tables, scratch))
    again = _rows(jobs.load_invoice_fact(spark, tables, scratch))
    assert first == again
    assert len({r[0] for r in first}) == len(first)
    quarantine = spark.read.parquet(f"{scratch}/fact_invoice_quarantine")
    assert quarantine.count() > 0
    assert os.path.isdir(f"{scratch}/dim_vendor")


def test_invoice_load_can_partition_by_status(spark, tables, scratch):
    df = jobs.load_invoice_fact(spark, tables, scratch, partition_by_status=True)
    assert any(name.startswith("status=") for name in os.listdir(f"{scratch}/fact_invoice"))
    assert df.count() == jobs.load_invoice_fact(spark, tables, f"{scratch}/plain").count()


def test_strict_load_stops_on_dirty_vendors(spark, tables, scratch):
    with pytest.raises(ValueError):
        jobs.load_star_schema(spark, tables, scratch, strict=True)


def test_star_counts_add_up(spark, tables, scratch):
    counts = {r["table_name"]: r for r in jobs.load_star_schema(spark, tables, scratch).collect()}
    for name in ("dim_vendor", "fact_slo_log"):
        r = counts[name]
        assert r["accepted_rows"] + r["rejected_rows"] == r["input_rows"]
    inv = counts["fact_invoice"]
    assert inv["accepted_rows"] + inv["rejected_rows"] <= inv["input_rows"]
    assert counts["dim_date"]["accepted_rows"] == 2192


def test_reporting_pack_writes_every_report(spark, tables, scratch):
    pack = {r["report"]: r for r in jobs.monthly_reporting_pack(spark, tables, "2025-01-01", scratch).collect()}
    assert set(pack) == set(jobs.REPORT_PACK)
    for name, r in pack.items():
        assert spark.read.parquet(r["path"]).count() == r["row_count"]


def test_partitioned_rerun_drops_a_vanished_status(spark, scratch):
    from ledgerlens.plans.jobs import write_table

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(spark.createDataFrame([("a", "Paid"), ("b", "Pending")], "id string, status string"),
                    f"{scratch}/fact", ["status"])
        again = write_table(spark.createDataFrame([("a", "Paid")], "id string, status string"), f"{scratch}/fact",
                            ["status"])
        assert [r.id for r in again.collect()] == ["a"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_reports_follow_a_replaced_table(spark, data_root, scratch):
    from ledgerlens.plans import insights

    source = spark.read.parquet(f"{data_root}/sf0.001/invoices.parquet")
    path = f"{scratch}/invoices"
    ranks = []
    for share in (1.0, 0.2):
        source.sample(share, seed=1).write.mode("overwrite").parquet(path)
        ranks.append(insights.vendor_exposure_rank(spark.read.parquet(path), "2025-01-01").count())
    assert ranks[1] < ranks[0]
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_a_range_without_a_month_end_has_no_rows(spark, data_root):
    from ledgerlens.plans import jobs

    for job in (jobs.month_end_exposure, jobs.month_end_aging, jobs.days_payable_outstanding):
        assert job(spark, f"{data_root}/sf0.001", start="2021-01-01", end="2021-01-15").isEmpty()
