"""The eight reports on a small hand-built star schema, values and order checked."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerlens.plans import reports as R
from fixture_rows import AS_OF, d, frames


@pytest.fixture(scope="module")
def star(spark):
    return frames(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def dec(x):
    return Decimal(x) if x is not None else None


def test_invoice_aging_buckets_and_nulls(star):
    _, invoices, _ = star
    got = rows(R.invoice_aging(invoices, AS_OF))
    assert got == [
        ("V1", 8, dec("255.00"), dec("6.00"), dec("24.00"), dec("96.00"), dec("128.00")),
        ("V5", 1, None, dec("0.00"), dec("0.00"), dec("0.00"), dec("0.00")),
    ]


def test_slo_compliance_rates_and_order(star):
    _, _, approvals = star
    got = rows(R.slo_compliance(approvals))
    assert got == [
        ("APAC", d("2024-01-01"), 3, 1, 33.3, 7.5),
        ("AMER", d("2024-02-01"), 1, 0, 0.0, None),
        ("EMEA", d("2024-02-01"), 3, 1, 33.3, 9.0),
    ]


def test_monthly_volume_bridge_skips_gaps(star):
    _, invoices, _ = star
    got = rows(R.monthly_volume_bridge(invoices))
    assert got == [
        (None, 1, None, None, None, None, None),
        (d("2023-12-01"), 1, dec("100.00"), 1, None, 0, 0.0),
        (d("2024-01-01"), 4, dec("1700.50"), 1, dec("100.00"), 3, 300.0),
        (d("2024-03-01"), 3, dec("224.00"), 4, dec("1700.50"), -1, -25.0),
        (d("2024-04-01"), 5, dec("139.00"), 3, dec("224.00"), 2, 66.7),
        (d("2024-05-01"), 3, dec("7.00"), 5, dec("139.00"), -2, -40.0),
    ]


def test_vendor_spend_concentration_merges_and_ties(star):
    vendors, invoices, _ = star
    got = rows(R.vendor_spend_concentration(invoices, vendors))
    expected = {
        ("Acme", "IT", "APAC", True, 30, 2, dec("300.25"), 44.45, 1, dec("6.01")),
        ("Borealis", "Freight", "EMEA", False, 60, 1, dec("300.25"), 44.45, 1, dec("6.01")),
        ("Cobalt", "Freight", "EMEA", False, 45, 2, dec("75.00"), 11.10, 3, dec("1.50")),
    }
    assert set(got) == expected
    assert got[-1][0] == "Cobalt"


def test_platform_exception_rate(star):
    _, invoices, _ = star
    got = rows(R.platform_exception_rate(invoices, AS_OF))
    assert got == [
        ("Coupa", 9, 2, 0, 3, 22.2),
        ("Other", 5, 0, 1, 0, 20.0),
        ("Legacy ERP", 3, 0, 0, 0, 0.0),
    ]


def test_slo_breach_root_cause(star):
    _, _, approvals = star
    got = rows(R.slo_breach_root_cause(approvals))
    assert set(got[:2]) == {("APAC", "Coupa", "Manager", 2, 8.0, 8, 1.0),
                            ("EMEA", "Other", "MD", 2, 9.0, 15, 8.0)}
    assert got[2] == ("AMER", "Coupa", "Director", 1, None, None, None)


def test_cumulative_spend_never_resets(star):
    _, invoices, _ = star
    got = rows(R.cumulative_spend(invoices))
    assert got == [
        (d("2023-10-01"), "APAC", dec("100.00"), dec("100.00")),
        (d("2024-01-01"), "APAC", dec("200.25"), dec("300.25")),
        (d("2024-01-01"), "EMEA", dec("300.25"), dec("300.25")),
        (d("2024-04-01"), "AMER", dec("65.00"), dec("65.00")),
        (d("2024-04-01"), "EMEA", dec("50.00"), dec("350.25")),
    ]


def test_payment_behaviour_weighted_terms(star):
    vendors, invoices, _ = star
    got = rows(R.payment_behaviour(invoices, vendors))
    assert got == [
        ("IT", "APAC", True, 2, 25.0, 30.0, 50.0),
        ("Freight", "EMEA", False, 2, 26.5, 53.0, 50.0),
    ]
