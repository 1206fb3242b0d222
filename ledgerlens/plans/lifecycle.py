"""Reports that follow invoices through approval to payment, and movements between months.

Approvals reach invoices through ``approval_invoices``. What is known about an
invoice's approvals is first reduced to one row per invoice id, so repeated
pairs and repeated log rows never repeat an invoice. Ids match as exact text
and NULL matches nothing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions import meets_slo, month_start, quarter_start, ratio_pct
from ledgerlens.operators.skew import salted_join
from ledgerlens.plans.governance import unique_vendor_rows
from ledgerlens.plans.insights import as_date, calendar_months
from ledgerlens.plans.reports import paid_with_date


def _amount(condition: Column | None = None) -> Column:
    """Sum of ``amount_usd``, with missing amounts and no rows as 0."""
    value = F.col("amount_usd") if condition is None else F.when(condition, F.col("amount_usd"))
    return F.coalesce(F.sum(value), F.lit(Decimal("0.00"))).cast(S.MONEY_SUM)


def _pairs(approval_invoices: DataFrame) -> DataFrame:
    return approval_invoices.where("process_id is not null and invoice_id is not null").distinct()


def approvals_per_invoice(approval_invoices: DataFrame, approvals: DataFrame) -> DataFrame:
    """Per invoice id: its logged processes, first submission, final approval, and whether all met their SLO.

    ``approved_date`` stays NULL while any of the processes is not approved.
    """
    processes = approvals.groupBy("process_id").agg(
        F.min("submitted_date").alias("submitted"), F.max("approved_date").alias("approved"),
        F.bool_and(meets_slo()).alias("met"))
    return (salted_join(_pairs(approval_invoices), processes, "process_id").groupBy("invoice_id")
            .agg(F.count(F.lit(1)).alias("approvals"), F.min("submitted").alias("submitted_date"),
                 F.when(F.count("approved") == F.count(F.lit(1)), F.max("approved")).alias("approved_date"),
                 F.bool_and("met").alias("slo_met")))


def invoice_lifecycle(invoices: DataFrame, approval_invoices: DataFrame, approvals: DataFrame) -> DataFrame:
    """Each invoice row from issue through submission and approval to payment, with the days between."""
    joined = salted_join(invoices.select("invoice_id", "status", "invoice_date", "paid_date"),
                         approvals_per_invoice(approval_invoices, approvals), "invoice_id", "left")
    return joined.select(
        "invoice_id", "status", "invoice_date", "submitted_date", "approved_date", "paid_date",
        F.coalesce("approvals", F.lit(0)).cast("long").alias("approvals"),
        F.datediff("submitted_date", "invoice_date").alias("days_to_submit"),
        F.datediff("approved_date", "submitted_date").alias("days_in_approval"),
        F.datediff("paid_date", "approved_date").alias("days_to_pay"))


def payments_without_approval(invoices: DataFrame, approval_invoices: DataFrame, approvals: DataFrame) -> DataFrame:
    """Payments never submitted for approval, still waiting for it, or made before it."""
    paid = paid_with_date(invoices).select("invoice_id", "vendor_id", "amount_usd", "paid_date")
    finding = (F.when(F.col("approvals").isNull(), "no_approval")
               .when(F.col("approved_date").isNull(), "approval_open")
               .when(F.col("paid_date") < F.col("approved_date"), "paid_before_approval"))
    return (salted_join(paid, approvals_per_invoice(approval_invoices, approvals), "invoice_id", "left")
            .select("invoice_id", "vendor_id", "amount_usd", "paid_date", "approved_date", finding.alias("finding"))
            .where("finding is not null"))


def late_payment_root_cause(invoices: DataFrame, approval_invoices: DataFrame, approvals: DataFrame) -> DataFrame:
    """Late payments per platform by whether the invoice's approvals met their SLO.

    One breached approval makes the outcome ``breached``; invoices without a
    logged approval have the outcome ``none``.
    """
    paid = (paid_with_date(invoices).where("due_date is not null")
            .select("invoice_id", "platform", "due_date", "paid_date", "amount_usd"))
    outcome = F.when(F.col("slo_met").isNull(), "none").when(F.col("slo_met"), "met").otherwise("breached")
    late = F.col("paid_date") > F.col("due_date")
    groups = (salted_join(paid, approvals_per_invoice(approval_invoices, approvals), "invoice_id", "left")
              .groupBy("platform", outcome.alias("approval_outcome"))
              .agg(F.count(F.lit(1)).alias("payments"), F.count_if(late).alias("late_payments"),
                   _amount(late).alias("late_amount"),
                   F.sum(F.when(late, F.datediff("paid_date", "due_date"))).alias("_days")))
    return groups.select(
        "platform", "approval_outcome", "payments", "late_payments", "late_amount",
        ratio_pct(F.col("late_payments"), F.col("payments"), 1).alias("late_rate_pct"),
        ratio_pct(F.col("_days"), F.col("late_payments"), 1, scale=1).alias("avg_days_late"))


def approval_sla_by_vendor_segment(approvals: DataFrame, approval_invoices: DataFrame, invoices: DataFrame,
                                   vendors: DataFrame) -> DataFrame:
    """Approval SLO compliance and mean approval time by the category of the vendors whose invoices were approved.

    An approval event counts once for each distinct category it leads to.
    """
    billed = invoices.where("invoice_id is not null and vendor_id is not null").select("invoice_id", "vendor_id")
    of_vendor = salted_join(_pairs(approval_invoices), billed.distinct(), "invoice_id").select(
        "process_id", "vendor_id").distinct()
    categories = vendors.where("vendor_id is not null").select("vendor_id", "category").distinct()
    segments = salted_join(of_vendor, categories, "vendor_id").select("process_id", "category").distinct()
    processes = approvals.groupBy("process_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(meets_slo()).alias("met"),
        F.sum("days_to_approve").alias("days"), F.count("days_to_approve").alias("timed"))
    total = (segments.join(processes, "process_id").groupBy("category")
             .agg(*[F.sum(c).alias(c) for c in ("n", "met", "days", "timed")]))
    return total.select(
        "category", F.col("n").alias("total_processes"), F.col("met").alias("slo_met_count"),
        ratio_pct(F.col("met"), F.col("n"), 1).alias("slo_compliance_pct"),
        ratio_pct(F.col("days"), F.col("timed"), 1, scale=1).alias("avg_days_to_approve"))


def invoice_change_audit(invoices: DataFrame, accepted: DataFrame) -> DataFrame:
    """What each accepted invoice version changes in the snapshot: new, changed or unchanged, where and by how much.

    A column is changed when any snapshot row of the invoice differs from the
    version; NULL equals only NULL.
    """
    compared = [c for c in S.INVOICE_COLUMNS if c != "invoice_id"]
    versions = accepted.select("invoice_id", *[F.col(c).alias(f"new_{c}") for c in compared])
    before = (salted_join(invoices.select(*S.INVOICE_COLUMNS), versions, "invoice_id").groupBy("invoice_id")
              .agg(F.count(F.lit(1)).alias("snapshot_rows"), _amount().alias("_before"),
                   *[F.bool_or(~F.col(c).eqNullSafe(F.col(f"new_{c}"))).alias(f"differs_{c}") for c in compared]))
    columns = F.array_compact(F.array(*[F.when(F.col(f"differs_{c}"), c) for c in compared]))
    rows = F.coalesce("snapshot_rows", F.lit(0)).cast("long")
    zero = F.lit(Decimal("0.00"))
    return (accepted.select("invoice_id", "amount_usd").join(before, "invoice_id", "left")
            .select("invoice_id", columns.alias("changed_columns"), rows.alias("snapshot_rows"),
                    (F.coalesce("amount_usd", zero) - F.coalesce("_before", zero)).cast(S.MONEY_SUM)
                    .alias("amount_change"))
            .select("invoice_id", F.when(F.col("snapshot_rows") == 0, "new")
                    .when(F.size("changed_columns") > 0, "changed").otherwise("unchanged").alias("change"),
                    "changed_columns", "snapshot_rows", "amount_change"))


def payables_rollforward(invoices: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Opening payables, invoices received, payments made and closing payables per region and month.

    Covers the months of ``start`` to ``end``. A payment dated before its
    invoice counts in the invoice's month. Invoices are reduced to one row
    per region and month before balances are accumulated.
    """
    first, last = as_date(start).replace(day=1), as_date(end).replace(day=1)
    rows = invoices.where(F.col("invoice_date").isNotNull() & F.coalesce(F.col("status") != "Rejected", F.lit(True)))
    paid_on = F.when(F.col("paid_date").isNotNull(), F.greatest("invoice_date", "paid_date"))
    moves = F.explode(F.array(F.struct(month_start("invoice_date").alias("month"), F.lit(False).alias("paid")),
                              F.struct(month_start(paid_on).alias("month"), F.lit(True).alias("paid"))))
    monthly = (rows.select("region", "amount_usd", moves.alias("move")).groupBy("region", "move.month")
               .agg(_amount(~F.col("move.paid")).alias("invoiced"), _amount(F.col("move.paid")).alias("paid")))
    zero = F.lit(Decimal("0.00")).cast(S.MONEY_SUM)
    every_month = monthly.select("region").distinct().select(
        "region", F.explode(calendar_months(first, last)).alias("month"), zero.alias("invoiced"), zero.alias("paid"))
    filled = (monthly.where("month is not null").unionByName(every_month).groupBy("region", "month")
              .agg(F.sum("invoiced").alias("invoiced"), F.sum("paid").alias("paid")))
    closing = F.sum(F.col("invoiced") - F.col("paid")).over(W.partitionBy("region").orderBy("month"))
    money = lambda value, name: value.cast(S.MONEY_SUM).alias(name)
    return (filled.withColumn("closing", closing).where(F.col("month").between(F.lit(first), F.lit(last)))
            .select("region", "month",
                    money(F.col("closing") - F.col("invoiced") + F.col("paid"), "opening_amount"),
                    money(F.col("invoiced"), "invoiced_amount"), money(F.col("paid"), "paid_amount"),
                    money(F.col("closing"), "closing_amount")))


def spend_cube(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Paid spend with every subtotal by quarter, region and vendor category.

    ``breakdown`` names the columns a row is broken down by, ``total`` for
    none. Vendor ids that are unknown or repeated have no category.
    """
    levels = ("quarter", "region", "category")
    per_vendor = (invoices.where(F.col("status") == "Paid")
                  .groupBy("vendor_id", quarter_start("invoice_date").alias("quarter"), "region")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("spend")))
    named = F.concat_ws("+", *[F.when(F.grouping(c) == 0, c) for c in levels])
    return (salted_join(per_vendor, unique_vendor_rows(vendors, ["category"]), "vendor_id", "left").cube(*levels)
            .agg(named.alias("_named"), F.sum("n").alias("invoice_count"),
                 F.count_distinct("vendor_id").alias("vendor_count"), F.sum("spend").cast(S.MONEY_SUM).alias("spend_usd"))
            .select(F.when(F.col("_named") == "", "total").otherwise(F.col("_named")).alias("breakdown"), *levels,
                    "invoice_count", "vendor_count", "spend_usd"))


def vendor_movement_bridge(invoices: DataFrame) -> DataFrame:
    """Each month's change in invoice value by vendors that started, stopped, grew, shrank or stayed.

    Months are compared with the latest earlier month that has invoices; the
    first month has no output. The list of months is bounded by the calendar.
    """
    monthly = (invoices.where("invoice_date is not null").groupBy("vendor_id", month_start("invoice_date").alias("m"))
               .agg(_amount().alias("amount")))
    by_month = W.orderBy("m")
    months = monthly.select("m").distinct().select(
        "m", F.lead("m").over(by_month).alias("following"), F.lag("m").over(by_month).isNull().alias("is_first"))
    sides = F.explode(F.array(
        F.struct(F.when(~F.col("is_first"), F.col("m")).alias("month"), F.lit(True).alias("later")),
        F.struct(F.col("following").alias("month"), F.lit(False).alias("later"))))
    later = F.col("side.later")
    pairs = (monthly.join(F.broadcast(months), "m").select("vendor_id", "amount", sides.alias("side"))
             .where("side.month is not null").groupBy("vendor_id", "side.month")
             .agg(F.max(F.when(later, F.col("amount"))).alias("now"),
                  F.max(F.when(~later, F.col("amount"))).alias("before")))
    movement = (F.when(F.col("before").isNull(), "started").when(F.col("now").isNull(), "stopped")
                .when(F.col("now") > F.col("before"), "grew").when(F.col("now") < F.col("before"), "shrank")
                .otherwise("unchanged"))
    zero = F.lit(Decimal("0.00"))
    total = (pairs.groupBy("month", movement.alias("movement"))
             .agg(F.count(F.lit(1)).alias("vendors"),
                  F.coalesce(F.sum("before"), zero).cast(S.MONEY_SUM).alias("prev_amount"),
                  F.coalesce(F.sum("now"), zero).cast(S.MONEY_SUM).alias("amount"))
             .withColumn("amount_change", (F.col("amount") - F.col("prev_amount")).cast("decimal(26,2)")))
    return total.withColumn("pct_change", ratio_pct(F.col("amount_change"), F.col("prev_amount"), 1))
