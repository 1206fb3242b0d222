"""Governance operators find every injected fault and let legal NULLs pass.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledgerlens import schema as S


def _feed_row(record_id, invoice_id, **values):
    base = dict(vendor_id="V1", platform="Coupa", invoice_date="2024-01-05",
                due_date="2024-02-04", paid_date=None, amount_usd="10.00", status="Pending",
                region="APAC", invoice_type="PO")
    base.update(values)
    return (record_id, dt.datetime(2024, 7, 1, 0, 0, record_id), "inbound/test.csv", invoice_id,
            *[base[c] for c in S.INVOICE_COLUMNS[1:]])


def test_vendor_eligibility_default_only_when_column_missing(spark, scratch):
    rows = [("V1", "Acme", "IT", "APAC", 30, "Coupa", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "vendor_id string, vendor_name string, category string, "
                                     "region string, payment_terms_days int, platform string, "
                                     "updated_at timestamp")
    df.write.parquet(f"{scratch}/vendor_master.parquet")
    from ledgerlens.sources import read_vendor_master
    loaded = read_vendor_master(spark, scratch, with_defaults=True)
    assert loaded.collect()[0]["is_discounting_eligible"] is False
    assert loaded.columns == S.VENDOR_MASTER.fieldNames()


def test_lookalike_vendors_fold_case_and_spaces(spark):
    from ledgerlens.plans.governance import lookalike_vendors
    stamp = dt.datetime(2024, 1, 1)
    rows = [("V1", "Acme  Trading", stamp), ("V2", " acme trading ", stamp),
            ("V3", "ACME\tTrading", stamp), ("V4", "Acme Trade", stamp),
            ("V1", "Acme Trading", stamp), (None, "acme trading", stamp)]
    df = spark.createDataFrame(rows, "vendor_id string, vendor_name string, updated_at timestamp")
    got = sorted(tuple(r) for r in lookalike_vendors(df).collect())
    assert got == [("V1", "acme trading", "V1", 3), ("V2", "acme trading", "V1", 3),
                   ("V3", "acme trading", "V1", 3)]
