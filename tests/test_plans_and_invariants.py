"""Plan shape (pushdown, pruning, no Python in the hot path) and cross-report invariants."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_rank
from ledgerlens.plans import jobs, reports as R
from ledgerlens.sources import read_approval_log, read_invoices, read_vendor_master


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["invoice_aging", "slo_compliance", "monthly_volume_bridge", "vendor_spend_concentration",
           "platform_exception_rate", "slo_breach_root_cause", "cumulative_spend", "payment_behaviour"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, tables, name):
    fn = getattr(jobs, name)
    plan = _plan(fn(spark, tables))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in plan


def test_aging_scan_is_pruned_and_filtered(spark, tables):
    plan = _plan(jobs.invoice_aging(spark, tables, as_of="2025-01-01"))
    assert "PushedFilters: [IsNotNull(status)" in plan
    assert "ReadSchema: struct<vendor_id:string,due_date:date,amount_usd:decimal(15,2),status:string>" in plan


def test_late_payment_scoring_joins_open_invoices_only(spark, tables):
    scans = [line for line in _plan(jobs.late_payment_model(spark, tables)).splitlines() if "invoices.parquet" in line]
    assert scans and all("IsNotNull(status)" in line for line in scans)


def test_vendor_ranking_has_no_single_partition_window_over_vendors(spark, tables):
    groups = R.vendor_group_spend(read_invoices(spark, tables), read_vendor_master(spark, tables))
    df = global_rank(groups, "total_spend_usd", "spend_rank")
    plan = df._jdf.queryExecution().executedPlan().toString()
    rank_windows = [line for line in plan.splitlines() if "Window [" in line and "rank(" in line]
    assert rank_windows
    assert all("__bucket" in line.split("], [")[1] for line in rank_windows)


def test_bridge_counts_add_up(spark, tables):
    inv = read_invoices(spark, tables)
    bridge = R.monthly_volume_bridge(inv)
    assert bridge.agg(F.sum("invoice_count")).first()[0] == inv.count()
    rate = R.platform_exception_rate(inv, "2025-01-01")
    assert rate.agg(F.sum("total_invoices")).first()[0] == inv.count()


def test_unmet_slo_total_equals_breaches(spark, tables):
    log = read_approval_log(spark, tables)
    comp = R.slo_compliance(log).agg(F.sum(F.col("total_processes") - F.col("slo_met_count"))).first()[0]
    breaches = R.slo_breach_root_cause(log).agg(F.sum("breach_count")).first()[0]
    assert comp == breaches


def test_last_running_total_is_region_paid_spend(spark, tables):
    inv = read_invoices(spark, tables)
    cum = R.cumulative_spend(inv).collect()
    last = {}
    for r in cum:
        last[r["region"]] = r["cumulative_spend_ytd"]
    paid = {r[0]: r[1] for r in inv.where("status = 'Paid'").groupBy("region")
            .agg(F.sum("amount_usd")).collect()}
    assert {k: Decimal(v) for k, v in last.items()} == {k: Decimal(v) for k, v in paid.items()}


def test_shares_add_to_one_hundred(spark, tables):
    df = jobs.vendor_spend_concentration(spark, tables)
    total = df.agg(F.sum("spend_share_pct")).first()[0]
    assert abs(total - 100.0) < 0.005 * df.count() + 1e-9


def test_results_survive_repartitioning(spark, tables):
    inv = read_invoices(spark, tables)
    a = sorted(map(tuple, R.invoice_aging(inv, "2025-01-01").collect()), key=str)
    b = sorted(map(tuple, R.invoice_aging(inv.repartition(13), "2025-01-01").collect()), key=str)
    assert a == b
