"""The eight management reports over the invoice and approval data.

Each report takes DataFrames shaped like the source tables (``invoices``,
``vendor_master``, ``approval_log``) or the star schema's facts, and returns
a DataFrame. Text codes are compared exactly: ``PAID`` is not ``Paid``.
NULL grouping keys form their own group.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions import (
    as_of_date,
    is_open,
    meets_slo,
    month_start,
    quarter_start,
    ratio_pct,
    round_half_up,
)
from ledgerlens.operators.analytics import (
    bucketed_sum,
    conditional_rate,
    period_rollup,
    period_over_period,
    running_total,
    share_and_rank,
)

AGING_BUCKETS = (
    ("aged_0_30", 1, 30),
    ("aged_31_60", 31, 60),
    ("aged_61_90", 61, 90),
    ("aged_90_plus", 91, None),
)
AGING_COLUMNS = [name for name, _, _ in AGING_BUCKETS]
DISCOUNT_RATE = Decimal("0.02")


def open_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices still owed: status present and not exactly Paid or Rejected."""
    return invoices.where(is_open("status"))


def aging_measures(as_of: dt.date | str | None):
    """Aggregates shared by the aging reports: count, exposure, four buckets."""
    age = F.datediff(as_of_date(as_of), F.col("due_date"))
    extra = [F.count(F.lit(1)).alias("invoice_count"),
             F.sum("amount_usd").alias("total_exposure_usd")]
    return age, extra


def _aging(df: DataFrame, keys: list[str], as_of) -> DataFrame:
    age, extra = aging_measures(as_of)
    out = bucketed_sum(df, keys, "amount_usd", age, AGING_BUCKETS, extra)
    return out.select(
        *keys, "invoice_count",
        F.col("total_exposure_usd").cast(S.MONEY_SUM).alias("total_exposure_usd"),
        *[F.col(c).cast(S.MONEY_SUM).alias(c) for c in AGING_COLUMNS],
    )


def invoice_aging(invoices: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Open exposure per vendor in four overdue-age buckets, as of a date.

    Age is ``as_of - due_date`` in days; buckets are 1-30, 31-60, 61-90 and
    91 or more. An invoice not yet overdue (or without a due date) counts
    toward the count and exposure but no bucket. One partial aggregate per
    input partition absorbs heavy vendors before the shuffle.
    """
    out = _aging(open_invoices(invoices), ["vendor_id"], as_of)
    return out.orderBy(F.col("total_exposure_usd").desc_nulls_last())


def slo_compliance(approvals: DataFrame) -> DataFrame:
    """Approval SLO hit rate and mean approval time by region and month."""
    met, pct = conditional_rate(meets_slo())
    out = period_rollup(approvals, "submitted_date", "month", ["region"], [
        F.count(F.lit(1)).alias("total_processes"),
        met.alias("slo_met_count"),
        pct.alias("_pct"),
        F.avg(F.col("days_to_approve").cast("double")).alias("_avg")])
    return (out.select(
        "region", "month", "total_processes", "slo_met_count",
        F.col("_pct").cast("double").alias("slo_compliance_pct"),
        round_half_up(F.col("_avg"), 1).alias("avg_days_to_approve"))
        .orderBy(F.col("month").asc_nulls_first(), F.col("region").asc_nulls_first()))


def monthly_volume(invoices: DataFrame) -> DataFrame:
    """Invoice count and value per month of invoice date (NULL month its own)."""
    return (invoices.groupBy(month_start("invoice_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.sum("amount_usd").cast(S.MONEY_SUM).alias("total_amount")))


def monthly_volume_bridge(invoices: DataFrame) -> DataFrame:
    """Monthly count and value beside the previous month that has invoices.

    The lag runs over one row per month, so its single window partition
    stays as small as the calendar, whatever the invoice volume.
    """
    return volume_bridge(monthly_volume(invoices)).orderBy(F.col("month").asc_nulls_first())


def volume_bridge(volume: DataFrame) -> DataFrame:
    """The bridge from one row of count and value per month."""
    monthly = period_over_period(volume, "month", ["invoice_count", "total_amount"])
    return monthly.select(
        "month", "invoice_count", "total_amount",
        F.col("prev_invoice_count").alias("prev_month_count"),
        F.col("prev_total_amount").alias("prev_month_amount"),
        F.col("invoice_count_change").alias("count_change"),
        F.col("invoice_count_change_pct").alias("pct_change"))


def paid_spend_by_vendor_id(invoices: DataFrame) -> DataFrame:
    """Per vendor id: Paid invoice count (non-NULL ids) and spend.

    Aggregating before any join to the vendor master keeps a heavy vendor to
    one row per partition, so the join itself is never skewed.
    """
    return (invoices.where(F.col("status") == "Paid")
            .where(F.col("vendor_id").isNotNull())
            .groupBy("vendor_id")
            .agg(F.count("invoice_id").alias("_count"),
                 F.sum("amount_usd").alias("_spend")))


VENDOR_GROUP = ["vendor_name", "category", "region", "is_discounting_eligible",
                "payment_terms_days"]


def vendor_group_spend(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Paid spend per vendor group (name, category, region, eligibility, terms).

    A vendor id held by k master rows counts its invoices k times, and
    look-alike vendors under different ids merge into one group.
    """
    return group_spend(paid_spend_by_vendor_id(invoices), vendors)


def group_spend(per_id: DataFrame, vendors: DataFrame) -> DataFrame:
    """Spend per vendor group from one row of ``_count`` and ``_spend`` per vendor id."""
    v = vendors.select("vendor_id", *VENDOR_GROUP)
    return (per_id.join(v, "vendor_id")
            .groupBy(*VENDOR_GROUP)
            .agg(F.sum("_count").alias("invoice_count"),
                 F.sum("_spend").cast(S.MONEY_SUM).alias("total_spend_usd")))


def share_of_total(df: DataFrame, value: str, total_df: DataFrame, digits: int = 2) -> DataFrame:
    """Exact percentage of ``value`` in the grand total of ``total_df``.

    The total is a scalar subquery: computed once, then attached to every
    row as a constant, with no join and no single-partition window. NULL
    when the total is 0 or the value is NULL.
    """
    total = total_df.agg(F.sum(value).cast(S.MONEY_SUM_OF_SUMS)).scalar()
    return df.withColumn(f"__share_{value}", ratio_pct(F.col(value), total, digits))


def vendor_spend_concentration(invoices: DataFrame, vendors: DataFrame,
                               discount_rate: Decimal = DISCOUNT_RATE) -> DataFrame:
    """Paid spend, share of total, rank and discount opportunity per vendor group."""
    return (spend_concentration(vendor_group_spend(invoices, vendors), discount_rate)
            .orderBy(F.col("total_spend_usd").desc_nulls_last()))


def spend_concentration(groups: DataFrame, discount_rate: Decimal = DISCOUNT_RATE) -> DataFrame:
    """Share, rank and discount opportunity from one row of spend per vendor group."""
    ranked = share_and_rank(groups, "total_spend_usd", "spend_share_pct", "spend_rank")
    return ranked.select(
        *VENDOR_GROUP[:4], "payment_terms_days", "invoice_count", "total_spend_usd",
        "spend_share_pct",
        "spend_rank",
        F.round(F.col("total_spend_usd") * F.lit(discount_rate), 2).cast(S.MONEY_SUM)
        .alias("potential_2pct_saving"))


def platform_exception_rate(invoices: DataFrame,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Disputed, rejected and overdue counts and the exception rate per platform.

    Overdue means status exactly Pending with a due date before ``as_of``;
    it is reported but not part of the rate.
    """
    status = F.col("status")
    out = (invoices.groupBy("platform")
           .agg(F.count(F.lit(1)).alias("total_invoices"),
                F.count_if(status == "Disputed").alias("disputed_count"),
                F.count_if(status == "Rejected").alias("rejected_count"),
                F.count_if((status == "Pending") & (F.col("due_date") < as_of_date(as_of)))
                .alias("overdue_count")))
    return with_exception_rate(out).orderBy(F.col("exception_rate_pct").desc_nulls_last())


def with_exception_rate(counts: DataFrame) -> DataFrame:
    """Add the share of disputed and rejected invoices to counts per platform."""
    rate = round_half_up(F.lit(100.0) * (F.col("disputed_count") + F.col("rejected_count"))
                         / F.col("total_invoices"), 1)
    return counts.withColumn("exception_rate_pct", rate)


def slo_breaches(approvals: DataFrame) -> DataFrame:
    """Approval rows that do not meet their SLO (a NULL duration or target is a breach)."""
    return approvals.where(~meets_slo())


def slo_breach_root_cause(approvals: DataFrame) -> DataFrame:
    """Breach count and severity by region, platform and approver level."""
    days = F.col("days_to_approve")
    over = days - F.col("slo_target_days")
    out = (slo_breaches(approvals)
           .groupBy("region", "platform", "approver_type")
           .agg(F.count(F.lit(1)).alias("breach_count"),
                F.avg(days.cast("double")).alias("_avg_days"),
                F.max(days).alias("max_days_to_approve"),
                F.avg(over.cast("double")).alias("_avg_over")))
    return (out.select(
        "region", "platform", "approver_type", "breach_count",
        round_half_up(F.col("_avg_days"), 1).alias("avg_days_to_approve"),
        "max_days_to_approve",
        round_half_up(F.col("_avg_over"), 1).alias("avg_days_over_slo"))
        .orderBy(F.col("breach_count").desc()))


def quarterly_paid_spend(invoices: DataFrame) -> DataFrame:
    """Paid spend per invoice region and quarter of invoice date."""
    return (invoices.where(F.col("status") == "Paid")
            .groupBy(quarter_start("invoice_date").alias("quarter"), "region")
            .agg(F.sum("amount_usd").cast(S.MONEY_SUM).alias("quarterly_spend")))


def cumulative_spend(invoices: DataFrame) -> DataFrame:
    """Quarterly paid spend per invoice region and its running total.

    The running total never resets at a year boundary; see
    ``ytd_spend_by_region`` for the resetting one. Each window partition is
    one region's quarters.
    """
    return (accumulated_spend(quarterly_paid_spend(invoices))
            .orderBy(F.col("quarter").asc_nulls_first(), F.col("region").asc_nulls_first()))


def accumulated_spend(quarterly: DataFrame) -> DataFrame:
    """Running total per region from one row of spend per quarter and region."""
    out = running_total(quarterly, "quarterly_spend", "quarter", ["region"], "cumulative_spend_ytd")
    return out.select("quarter", "region", "quarterly_spend",
                      F.col("cumulative_spend_ytd").cast(S.MONEY_SUM_OF_SUMS).alias("cumulative_spend_ytd"))


SEGMENT = ["category", "region", "is_discounting_eligible"]


def paid_with_date(invoices: DataFrame) -> DataFrame:
    return invoices.where((F.col("status") == "Paid") & F.col("paid_date").isNotNull())


def payment_behaviour(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Days to pay, average terms and early-payment rate per vendor segment.

    Paid invoices are first reduced to sums and counts per vendor id, then
    joined to every master row of that id and summed per segment, which is
    the same as averaging over (invoice, vendor row) pairs but never ships
    a heavy vendor's invoices through the join.
    """
    days = F.datediff(F.col("paid_date"), F.col("invoice_date"))
    early = F.col("paid_date") < F.col("due_date")
    per_id = (paid_with_date(invoices).groupBy("vendor_id")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.sum(days.cast("long")).alias("_days_sum"),
                   F.count(days).alias("_days_n"),
                   F.count_if(early).alias("_early")))
    return segment_behaviour(per_id, vendors).orderBy(F.col("avg_days_to_pay").asc_nulls_first())


def segment_behaviour(per_id: DataFrame, vendors: DataFrame) -> DataFrame:
    """Averages and rates per vendor segment from one row of sums and counts per vendor id."""
    v = vendors.select("vendor_id", *SEGMENT, "payment_terms_days")
    terms = F.col("payment_terms_days").cast("long")
    joined = per_id.join(v, "vendor_id")
    out = (joined.groupBy(*SEGMENT)
           .agg(F.sum("_n").alias("payment_count"),
                F.sum("_days_sum").alias("_ds"),
                F.sum("_days_n").alias("_dn"),
                F.sum(terms * F.col("_n")).alias("_ts"),
                F.sum(F.when(terms.isNotNull(), F.col("_n"))).alias("_tn"),
                F.sum("_early").alias("_early")))
    avg_days = round_half_up(F.try_divide(F.col("_ds").cast("double"), F.col("_dn")), 1)
    return out.select(
        *SEGMENT, "payment_count",
        avg_days.alias("avg_days_to_pay"),
        round_half_up(F.try_divide(F.col("_ts").cast("double"), F.col("_tn")), 0).alias("avg_terms_days"),
        round_half_up(F.lit(100.0) * F.col("_early") / F.col("payment_count"), 1)
        .alias("early_payment_rate_pct"))
