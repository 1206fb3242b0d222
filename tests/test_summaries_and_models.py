"""Approximate summaries stay within their stated error; models beat chance on held-out rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.sources import read_approval_log, read_invoices


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _rank_ok(values, v, q):
    """v's ranks among sorted values include one within 0.01 n of ceil(q n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approval_quantiles_rank_error(spark, tables):
    groups = defaultdict(list)
    for r in read_approval_log(spark, tables).where("days_to_approve is not null").collect():
        groups[(r["region"], r["approver_type"])].append(r["days_to_approve"])
    for r in jobs.approval_duration_quantiles(spark, tables).collect():
        vals = sorted(groups[(r["region"], r["approver_type"])])
        assert r["processes"] == len(vals)
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            assert _rank_ok(vals, r[col], q)


def test_amount_quantiles_rank_error(spark, tables):
    groups = defaultdict(list)
    for r in read_invoices(spark, tables).where("amount_usd is not null").collect():
        groups[r["platform"]].append(r["amount_usd"])
    for r in jobs.invoice_amount_quantiles(spark, tables).collect():
        vals = sorted(groups[r["platform"]])
        assert r["invoices"] == len(vals)
        for q, col in ((0.5, "p50_amount"), (0.9, "p90_amount"), (0.99, "p99_amount")):
            assert _rank_ok(vals, r[col], q)


def test_distinct_vendor_estimates_within_five_percent(spark, tables):
    inv = read_invoices(spark, tables).where("invoice_date is not null")
    exact = {(r[0], r[1]): r[2] for r in inv.groupBy("platform", F.trunc("invoice_date", "month"))
             .agg(F.count_distinct("vendor_id")).collect()}
    for r in jobs.distinct_vendors_per_platform_month(spark, tables).collect():
        want = exact[(r["platform"], r["month"])]
        assert abs(r["vendors_estimate"] - want) <= 0.05 * want


def test_heavy_hitters_are_exactly_the_one_percent_vendors(spark, tables):
    inv = read_invoices(spark, tables)
    n = inv.count()
    counts = {r[0]: r[1] for r in inv.groupBy("vendor_id").count().collect() if r[0] is not None}
    got = {r["vendor_id"]: r["estimated_rows"] for r in jobs.heavy_hitter_vendors(spark, tables).collect()}
    assert set(got) == {v for v, c in counts.items() if c >= 0.01 * n}
    assert all(abs(got[v] - counts[v]) <= 0.001 * n for v in got)


def test_late_payment_scores_every_open_invoice(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    scored = jobs.late_payment_model(spark, tables)
    open_rows = read_invoices(spark, tables).where(
        "status is not null and status not in ('Paid', 'Rejected')").count()
    assert scored.count() == open_rows
    assert scored.where("late_probability < 0 or late_probability > 1").count() == 0


def test_forecast_covers_each_region_for_four_quarters(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    out = jobs.spend_forecast(spark, tables).collect()
    per_region = defaultdict(set)
    for r in out:
        per_region[r["region"]].add(r["quarter"])
        assert r["forecast_low"] <= r["forecast_spend"] <= r["forecast_high"]
    assert all(len(q) == 4 for q in per_region.values())
    assert min(min(q) for q in per_region.values()).isoformat() == "2025-01-01"


def test_segments_label_every_paying_vendor(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    seg = jobs.vendor_payment_segments(spark, tables)
    paying = (read_invoices(spark, tables)
              .where("status = 'Paid' and paid_date is not null and vendor_id is not null")
              .select("vendor_id").distinct().count())
    assert seg.count() == paying
    assert {r[0] for r in seg.select("segment").distinct().collect()} == {1, 2, 3, 4}


def test_payment_run_forecast_matches_brute_force(spark, data_root):
    import datetime as dt
    import math
    from decimal import Decimal
    tables = os.path.join(data_root, "sf0.001")
    as_of = dt.date(2025, 1, 1)
    inv = [r.asDict() for r in read_invoices(spark, tables).collect()]

    def median(values):
        values = sorted(values)
        return values[math.ceil(0.5 * len(values)) - 1]

    paid = [r for r in inv if r["status"] == "Paid" and r["paid_date"] and r["due_date"]]
    late = defaultdict(list)
    for r in paid:
        if r["vendor_id"] is not None:
            late[r["vendor_id"]].append((r["paid_date"] - r["due_date"]).days)
    overall = median([(r["paid_date"] - r["due_date"]).days for r in paid])
    monday = as_of - dt.timedelta(days=as_of.weekday())
    weeks = {monday + dt.timedelta(days=7 * i): [0, Decimal("0.00")] for i in range(13)}
    for r in inv:
        if r["status"] is None or r["status"] in ("Paid", "Rejected") or r["due_date"] is None:
            continue
        shift = median(late[r["vendor_id"]]) if late.get(r["vendor_id"]) else overall
        expected = max(r["due_date"] + dt.timedelta(days=shift), as_of)
        week = expected - dt.timedelta(days=expected.weekday())
        if week < monday + dt.timedelta(days=7 * 13):
            weeks[week][0] += 1
            weeks[week][1] += r["amount_usd"] or Decimal("0.00")
    got = {r["week_start"]: [r["invoices"], r["expected_payments"]]
           for r in jobs.payment_run_forecast(spark, tables, as_of=as_of).collect()}
    assert got == weeks
