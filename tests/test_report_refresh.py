"""Reports refreshed by feed changes equal a full run over the merged snapshot."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

from ledgerlens import schema as S
from ledgerlens.streaming import reports as RR

AS_OF = "2025-01-01"


def _rows(df):
    return sorted(map(str, df.collect()))


def _copy_tables(src, tables, names):
    os.makedirs(tables)
    for name in names:
        shutil.copyfile(f"{src}/{name}.parquet", f"{tables}/{name}.parquet")


def test_a_rejected_version_brings_the_snapshot_rows_back(spark, scratch):
    # Rows made up for this test.
    day = dt.date(2024, 5, 1)
    vendor = ("V1", "Acme", "IT", "APAC", 30, True, "Coupa", dt.datetime(2024, 1, 1))
    spark.createDataFrame([vendor], S.VENDOR_MASTER).write.parquet(f"{scratch}/t/vendor_master.parquet")
    invoice = lambda amount: ("I1", "V1", "Coupa", day, day, None, Decimal(amount), "Pending", "APAC", "PO")
    spark.createDataFrame([invoice(3), invoice(4)], S.INVOICES).write.parquet(f"{scratch}/t/invoices.parquet")

    def exposure(record_id, amount, hour):
        record = (record_id, dt.datetime(2024, 6, 1, hour), "f", "I1", "V1", "Coupa", "2024-05-01", "2024-05-01", None,
                  amount, "Pending", "APAC", "PO")
        (spark.createDataFrame([record], S.INVOICE_FEED).write.mode("append")
         .parquet(f"{scratch}/t/invoice_feed.parquet"))
        found = RR.refresh_reports_from_feed(spark, f"{scratch}/t", AS_OF, f"{scratch}/out").where(
            "report = 'invoice_aging' and measure = 'total_exposure_usd'").collect()
        return [(r.group_values, float(r.value)) for r in found]

    assert exposure(1, "10.00", 1) == [(["V1"], 10.0)]
    assert exposure(2, "N/A", 3) == [(["V1"], 7.0)]
    assert exposure(3, "20.00", 2) == [(["V1"], 7.0)]  # older than the rejected one
    assert exposure(4, "30.00", 4) == [(["V1"], 30.0)]
