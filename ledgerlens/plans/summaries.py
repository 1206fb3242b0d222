"""Approximate summaries: percentiles, distinct counts and heavy hitters.

Each keeps a bounded sketch per group (Greenwald-Khanna quantile summaries,
HyperLogLog++ registers) that merges map-side, so a group holding a third of
all rows costs the same shuffle as any other.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions import month_start

QUANTILES = (0.5, 0.9, 0.99)
# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approval_duration_quantiles(approvals: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile approval days per region and approver."""
    days = F.col("days_to_approve")
    q = F.percentile_approx(days, list(QUANTILES), QUANTILE_ACCURACY)
    out = (approvals.where(days.isNotNull())
           .groupBy("region", "approver_type")
           .agg(F.count(F.lit(1)).alias("processes"), q.alias("_q")))
    return out.select("region", "approver_type", "processes",
                      *[F.col("_q")[i].cast("int").alias(name)
                        for i, name in enumerate(("p50_days", "p90_days", "p99_days"))])


def invoice_amount_quantiles(invoices: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile invoice amounts per platform."""
    amount = F.col("amount_usd")
    q = F.percentile_approx(amount, list(QUANTILES), QUANTILE_ACCURACY)
    out = (invoices.where(amount.isNotNull())
           .groupBy("platform")
           .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q")))
    return out.select("platform", "invoices",
                      *[F.col("_q")[i].cast(S.MONEY).alias(name)
                        for i, name in enumerate(("p50_amount", "p90_amount", "p99_amount"))])


# Relative standard deviation of the HyperLogLog++ estimate.
DISTINCT_RSD = 0.01


def distinct_vendors_per_platform_month(invoices: DataFrame) -> DataFrame:
    """Approximate distinct vendors invoicing through each platform per month."""
    return (invoices.where(F.col("invoice_date").isNotNull())
            .groupBy("platform", month_start("invoice_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.approx_count_distinct("vendor_id", DISTINCT_RSD).alias("vendors_estimate")))


def heavy_hitter_vendors(invoices: DataFrame, share: float = 0.01) -> DataFrame:
    """Vendors holding at least ``share`` of all invoice rows, with their row counts.

    Counts per vendor are exact partial aggregates; the total is a scalar
    subquery, so no row reaches the driver.
    """
    total = invoices.agg(F.count(F.lit(1))).scalar()
    per_vendor = (invoices.where(F.col("vendor_id").isNotNull())
                  .groupBy("vendor_id").agg(F.count(F.lit(1)).alias("estimated_rows")))
    return per_vendor.where(F.col("estimated_rows") >= total * F.lit(Decimal(str(share))))
