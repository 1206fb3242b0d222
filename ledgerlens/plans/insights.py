"""Further reports for month-end close, discounting, approvals and trends.

Same conventions as ``reports``: exact text comparisons, NULL keys as their
own group, repeated rows counted each time. Where a report needs vendor
attributes, invoices are first reduced per vendor id and only then joined,
so a vendor holding a large share of invoices never skews the join.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions import (
    as_of_date,
    meets_slo,
    month_start,
    quarter_start,
    ratio_pct,
    round_half_up,
)
from ledgerlens.operators.analytics import bucketed_sum, period_over_period
from ledgerlens.operators.ranking import computed_once, global_rank, global_row_number
from ledgerlens.plans.governance import unique_vendor_rows
from ledgerlens.plans.reports import (
    AGING_BUCKETS,
    AGING_COLUMNS,
    DISCOUNT_RATE,
    aging_measures,
    open_invoices,
    paid_with_date,
    quarterly_paid_spend,
    share_of_total,
    slo_breaches,
    slo_compliance,
    vendor_group_spend,
)


def _money(col, name):
    return F.col(col).cast(S.MONEY_SUM).alias(name)


def aging_by_vendor_segment(invoices: DataFrame, vendors: DataFrame,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Open exposure in the four overdue buckets by vendor category and region.

    A vendor id held by exactly one master row takes that row's category and
    region; NULL, unknown and repeated ids fall under NULL, NULL.
    """
    age, extra = aging_measures(as_of)
    per_id = bucketed_sum(open_invoices(invoices), ["vendor_id"], "amount_usd", age,
                          AGING_BUCKETS, extra)
    seg = unique_vendor_rows(vendors, ["category", "region"])
    joined = per_id.join(seg, "vendor_id", "left")
    out = joined.groupBy("category", "region").agg(
        F.sum("invoice_count").alias("invoice_count"),
        F.sum("total_exposure_usd").alias("total_exposure_usd"),
        *[F.sum(c).alias(c) for c in AGING_COLUMNS])
    return out.select("category", "region", "invoice_count",
                      _money("total_exposure_usd", "total_exposure_usd"),
                      *[_money(c, c) for c in AGING_COLUMNS])


def overdue_pending_invoices(invoices: DataFrame,
                             as_of: dt.date | str | None = None) -> DataFrame:
    """Every Pending invoice past its due date, with days overdue."""
    day = as_of_date(as_of)
    return (invoices.where((F.col("status") == "Pending") & (F.col("due_date") < day))
            .select("invoice_id", "vendor_id", "platform", "due_date", "amount_usd",
                    F.datediff(day, F.col("due_date")).cast("int").alias("days_overdue")))


def eligible_vendor_ids(vendors: DataFrame) -> DataFrame:
    """Vendor ids held by exactly one master row, that row discount-eligible."""
    return (unique_vendor_rows(vendors, ["is_discounting_eligible"])
            .where(F.col("is_discounting_eligible")).select("vendor_id"))


def missed_early_payment_discount(invoices: DataFrame, vendors: DataFrame,
                                  discount_rate: Decimal = DISCOUNT_RATE) -> DataFrame:
    """Per eligible vendor: paid invoices not paid before their due date, and the 2% missed."""
    missed = F.col("due_date").isNull() | (F.col("due_date") <= F.col("paid_date"))
    per_id = (paid_with_date(invoices).groupBy("vendor_id")
              .agg(F.count(F.lit(1)).alias("paid_count"),
                   F.count_if(missed).alias("missed_count"),
                   F.coalesce(F.sum(F.when(missed, F.col("amount_usd"))),
                              F.lit(Decimal("0.00"))).alias("missed_amount")))
    out = per_id.join(eligible_vendor_ids(vendors), "vendor_id", "left_semi")
    return out.select(
        "vendor_id", "paid_count", "missed_count", _money("missed_amount", "missed_amount"),
        F.round(F.col("missed_amount") * F.lit(discount_rate), 2).cast(S.MONEY_SUM)
        .alias("missed_saving"))


def discount_capture_rate(invoices: DataFrame, vendors: DataFrame,
                          discount_rate: Decimal = DISCOUNT_RATE) -> DataFrame:
    """Per discount-eligible vendor and payment quarter: how much of the discount was taken.

    Paid invoices with a paid date of vendor ids held by exactly one master
    row that is eligible. ``early_count`` are those paid strictly before the
    due date; ``capture_rate_pct`` is their share of payments. The discount
    available is 2% of all paid amounts and the discount taken 2% of the
    early-paid amounts, both rounded to cents.
    """
    early = F.col("paid_date") < F.col("due_date")
    per = (paid_with_date(invoices).where(F.col("vendor_id").isNotNull())
           .groupBy("vendor_id", quarter_start("paid_date").alias("quarter"))
           .agg(F.count(F.lit(1)).alias("paid_count"), F.count_if(early).alias("early_count"),
                F.coalesce(F.sum("amount_usd"), F.lit(Decimal("0.00"))).alias("_all"),
                F.coalesce(F.sum(F.when(early, F.col("amount_usd"))),
                           F.lit(Decimal("0.00"))).alias("_early")))
    out = per.join(eligible_vendor_ids(vendors), "vendor_id", "left_semi")
    rate = F.lit(discount_rate)
    return out.select(
        "vendor_id", "quarter", "paid_count", "early_count",
        round_half_up(F.lit(100.0) * F.col("early_count") / F.col("paid_count"), 1)
        .alias("capture_rate_pct"),
        F.round(F.col("_all") * rate, 2).cast(S.MONEY_SUM).alias("discount_available"),
        F.round(F.col("_early") * rate, 2).cast(S.MONEY_SUM).alias("discount_taken"))


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _month_end(day: dt.date) -> dt.date:
    following = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return following - dt.timedelta(days=1)


def month_end_bounds(start: dt.date | str, end: dt.date | str) -> tuple[dt.date, dt.date]:
    """The first and last month-end dates within [start, end]."""
    s, e = as_date(start), as_date(end)
    first = _month_end(s)
    last = _month_end(e)
    if last > e:
        last = e.replace(day=1) - dt.timedelta(days=1)
    return first, last


def calendar_months(first: dt.date, last: dt.date) -> Column:
    """First days of the months from ``first`` to ``last``; empty if there are none."""
    if first > last:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))


def month_ends(spark, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per month-end date within [start, end]; size set by the range."""
    first, last = month_end_bounds(start, end)
    return (spark.range(1).select(F.explode(calendar_months(first, last)).alias("m"))
            .select(F.last_day("m").alias("month_end")))


def month_end_exposure(invoices: DataFrame, start: dt.date | str,
                       end: dt.date | str) -> DataFrame:
    """Outstanding and overdue invoice balances at each month end in a range.

    Each invoice is outstanding over an interval of month ends: from the end
    of its invoice month up to (not including) the end of its payment month.
    Rather than pairing every invoice with every month end, each invoice
    emits signed changes at the interval ends; the changes are summed per
    month end and accumulated over the (small) calendar.
    """
    spark = invoices.sparkSession
    calendar = month_ends(spark, start, end)
    first, last = (F.lit(d) for d in month_end_bounds(start, end))
    rows = invoices.where(F.col("invoice_date").isNotNull()
                          & F.coalesce(F.col("status") != "Rejected", F.lit(True)))
    amount = F.coalesce(F.col("amount_usd"), F.lit(Decimal("0.00")))
    zero = F.lit(Decimal("0.00"))
    open_from = F.last_day("invoice_date")
    open_to = F.last_day("paid_date")
    open_valid = open_to.isNull() | (open_to > open_from)
    overdue_from = F.greatest(open_from, F.last_day(F.date_add("due_date", 1)))
    overdue_valid = (open_valid & F.col("due_date").isNotNull()
                     & (open_to.isNull() | (overdue_from < open_to)))

    def event(day, valid, n, a, o):
        return F.struct(F.when(valid, day).alias("d"), F.lit(n).alias("n"),
                        a.alias("a"), o.alias("o"))

    events = F.array(
        event(open_from, open_valid, 1, amount, zero),
        event(open_to, open_valid, -1, -amount, zero),
        event(overdue_from, overdue_valid, 0, zero, amount),
        event(open_to, overdue_valid, 0, zero, -amount),
    )
    changes = (rows.select(F.explode(events).alias("e")).select("e.*")
               .where(F.col("d").isNotNull() & (F.col("d") <= last))
               .withColumn("d", F.greatest(F.col("d"), first))
               .groupBy(F.col("d").alias("month_end"))
               .agg(F.sum("n").alias("dn"), F.sum("a").alias("da"), F.sum("o").alias("do")))
    joined = calendar.join(changes, "month_end", "left").fillna(0, ["dn"])
    w = W.orderBy("month_end").rowsBetween(W.unboundedPreceding, W.currentRow)
    return joined.select(
        "month_end",
        F.sum("dn").over(w).cast("long").alias("open_count"),
        F.coalesce(F.sum("da").over(w), F.lit(Decimal("0.00"))).cast(S.MONEY_SUM)
        .alias("open_amount"),
        F.coalesce(F.sum("do").over(w), F.lit(Decimal("0.00"))).cast(S.MONEY_SUM)
        .alias("overdue_amount"),
    ).orderBy("month_end")


AGE_BANDS = (("current_amount", None), ("aged_1_30", 1), ("aged_31_60", 31),
             ("aged_61_90", 61), ("aged_91_plus", 91))


def month_end_aging(invoices: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Open exposure at each month end in a range, split by overdue age at that date.

    Outstanding as in ``month_end_exposure``; age is the month end minus the
    due date: not yet due (or no due date), 1-30, 31-60, 61-90 and 91 or
    more days. An invoice moves through the bands as month ends pass, so it
    emits a signed change wherever it enters or leaves a band; the changes
    are summed per month end and accumulated over the calendar, never
    pairing invoices with month ends.
    """
    spark = invoices.sparkSession
    calendar = month_ends(spark, start, end)
    first, last = (F.lit(d) for d in month_end_bounds(start, end))
    rows = invoices.where(F.col("invoice_date").isNotNull()
                          & F.coalesce(F.col("status") != "Rejected", F.lit(True)))
    amount = F.coalesce(F.col("amount_usd"), F.lit(Decimal("0.00")))
    open_from = F.last_day("invoice_date")
    open_to = F.last_day("paid_date")
    never = F.lit(dt.date(9999, 12, 31))
    # Month end from which each band applies; the first band applies from the start.
    entry = [open_from]
    for _, days in AGE_BANDS[1:]:
        entry.append(F.when(F.col("due_date").isNull(), never)
                     .otherwise(F.last_day(F.date_add("due_date", days))))
    open_valid = open_to.isNull() | (open_to > open_from)
    one = F.lit(Decimal("1.00"))
    # Band -1 counts open invoices: +1 when an invoice opens, -1 when it is paid.
    events = [F.struct(F.when(open_valid, open_from).alias("d"), F.lit(-1).alias("band"),
                       one.alias("a")),
              F.struct(F.when(open_valid, open_to).alias("d"), F.lit(-1).alias("band"),
                       (-one).alias("a"))]
    for i in range(len(AGE_BANDS)):
        lo = F.greatest(open_from, entry[i])
        hi = F.least(F.coalesce(open_to, never), entry[i + 1] if i + 1 < len(entry) else never)
        valid = lo < hi
        events.append(F.struct(F.when(valid, lo).alias("d"), F.lit(i).alias("band"),
                               amount.alias("a")))
        events.append(F.struct(F.when(valid & (hi < never), hi).alias("d"), F.lit(i).alias("band"),
                               (-amount).alias("a")))
    bands = [band for band, _ in AGE_BANDS]
    # Narrow (day, band, signed amount) changes, summed per month end and band, then one
    # column per band on the small result.
    per_band = (rows.select(F.explode(F.array(*events)).alias("e")).select("e.*")
                .where(F.col("d").isNotNull() & (F.col("d") <= last))
                .withColumn("d", F.greatest(F.col("d"), first))
                .groupBy(F.col("d").alias("month_end"), "band").agg(F.sum("a").alias("a")))
    changes = per_band.groupBy("month_end").agg(
        F.sum(F.when(F.col("band") == -1, F.col("a"))).alias("dn"),
        *[F.sum(F.when(F.col("band") == i, F.col("a"))).alias(b) for i, b in enumerate(bands)])
    joined = calendar.join(changes, "month_end", "left")
    w = W.orderBy("month_end").rowsBetween(W.unboundedPreceding, W.currentRow)
    zero = F.lit(Decimal("0.00"))
    return joined.select(
        "month_end",
        F.coalesce(F.sum("dn").over(w), F.lit(0)).cast("long").alias("open_count"),
        *[F.coalesce(F.sum(b).over(w), zero).cast(S.MONEY_SUM).alias(b) for b in bands],
    ).orderBy("month_end")


def approval_backlog_by_day(approvals: DataFrame) -> DataFrame:
    """Open approval processes per region at the end of each day.

    A row is open on day d when it was submitted on or before d and not yet
    approved (no approval date, or approved after d); repeated rows count
    each time. Each region's days run from its first submission to its last
    submission or approval. Each row emits +1 on submission and -1 on
    approval; daily changes are summed and accumulated per region, so the
    work grows with the rows and the calendar, not their product.
    """
    rows = approvals.where(F.col("submitted_date").isNotNull())
    start, stop = F.col("submitted_date"), F.col("approved_date")
    opens = stop.isNull() | (stop > start)
    events = F.array(
        F.struct(start.alias("day"), F.when(opens, 1).otherwise(0).alias("delta"),
                 F.lit(1).alias("submitted"), F.lit(0).alias("approved")),
        F.struct(stop.alias("day"), F.when(opens, -1).otherwise(0).alias("delta"),
                 F.lit(0).alias("submitted"), F.lit(1).alias("approved")))
    changes = (rows.select("region", F.explode(events).alias("e")).select("region", "e.*")
               .where(F.col("day").isNotNull())
               .groupBy("region", "day")
               .agg(F.sum("delta").alias("delta"), F.sum("submitted").alias("submitted"),
                    F.sum("approved").alias("approved")))
    # One row per region and day, generated per region from its own span.
    days = (changes.groupBy("region").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
            .select(F.col("region").alias("_r"), F.explode(F.sequence("lo", "hi")).alias("_d")))
    filled = (days.join(changes, F.col("_r").eqNullSafe(F.col("region"))
                        & (F.col("_d") == F.col("day")), "left")
              .select(F.col("_r").alias("region"), F.col("_d").alias("day"),
                      "delta", "submitted", "approved")
              .fillna(0, ["delta", "submitted", "approved"]))
    w = (W.partitionBy("region").orderBy("day")
         .rowsBetween(W.unboundedPreceding, W.currentRow))
    return filled.select("region", "day", F.sum("delta").over(w).cast("long").alias("open_processes"),
                         F.col("submitted").cast("long").alias("submitted"),
                         F.col("approved").cast("long").alias("approved"))


def days_payable_outstanding(invoices: DataFrame, start: dt.date | str,
                             end: dt.date | str) -> DataFrame:
    """Days payable outstanding per invoice region at each month end in a range.

    ``open_amount`` is the region's outstanding balance at the month end
    (outstanding as in ``month_end_exposure``); ``purchases`` the amount of
    its invoices dated in that month (status not exactly Rejected). DPO is
    open_amount / purchases times the days in the month, rounded half away
    from zero to 1 decimal, NULL when purchases are not positive. Balances
    come from signed interval changes accumulated per region over its month
    ends, which are generated per region rather than by pairing.
    """
    spark = invoices.sparkSession
    calendar = month_ends(spark, start, end)
    first, last = (F.lit(d) for d in month_end_bounds(start, end))
    rows = invoices.where(F.col("invoice_date").isNotNull()
                          & F.coalesce(F.col("status") != "Rejected", F.lit(True)))
    amount = F.coalesce(F.col("amount_usd"), F.lit(Decimal("0.00")))
    open_from = F.last_day("invoice_date")
    open_to = F.last_day("paid_date")
    open_valid = open_to.isNull() | (open_to > open_from)
    zero = F.lit(Decimal("0.00"))
    events = F.array(
        F.struct(F.when(open_valid, open_from).alias("d"), amount.alias("a"), zero.alias("p")),
        F.struct(F.when(open_valid, open_to).alias("d"), (-amount).alias("a"), zero.alias("p")),
        F.struct(open_from.alias("d"), zero.alias("a"), amount.alias("p")))
    changes = (rows.select("region", F.explode(events).alias("e")).select("region", "e.*")
               .where(F.col("d").isNotNull() & (F.col("d") <= last))
               .withColumn("carried", F.col("d") < first)
               .withColumn("d", F.greatest(F.col("d"), first))
               .groupBy("region", F.col("d").alias("month_end"))
               .agg(F.sum("a").alias("da"),
                    F.sum(F.when(~F.col("carried"), F.col("p"))).alias("purchases")))
    regions = changes.select(F.col("region").alias("_r")).distinct()
    lo, hi = month_end_bounds(start, end)
    grid = regions.select("_r", F.explode(calendar_months(lo, hi)).alias("_m")).select(
        "_r", F.last_day("_m").alias("_d"))
    joined = (grid.join(changes, F.col("_r").eqNullSafe(F.col("region"))
                        & (F.col("_d") == F.col("month_end")), "left")
              .select(F.col("_r").alias("region"), F.col("_d").alias("month_end"), "da",
                      F.coalesce(F.col("purchases"), zero).alias("purchases")))
    w = W.partitionBy("region").orderBy("month_end").rowsBetween(W.unboundedPreceding, W.currentRow)
    balances = joined.select("region", "month_end", "purchases",
                             F.coalesce(F.sum("da").over(w), zero).alias("open_amount"))
    days = F.dayofmonth("month_end")
    dpo = F.when(F.col("purchases") > 0,
                 ratio_pct(F.col("open_amount") * days, F.col("purchases"), 1, scale=1))
    return balances.select("region", "month_end",
                           F.col("open_amount").cast(S.MONEY_SUM).alias("open_amount"),
                           F.col("purchases").cast(S.MONEY_SUM).alias("purchases"),
                           dpo.alias("dpo_days"))


def platform_migration(invoices: DataFrame) -> DataFrame:
    """Per vendor and quarter, the platform carrying most paid spend and whether it changed.

    Paid invoices with a vendor id and invoice date. The main platform has
    the largest spend in the quarter (ties to the smallest platform text,
    NULL first); its share is of the vendor's quarterly spend (2 decimals,
    NULL if that is 0). ``prev_main_platform`` is the main platform in the
    vendor's previous quarter with spend; ``platform_changed`` is true when
    it differs. Spend is reduced per (vendor, quarter, platform) first, so the
    per-vendor window holds one row per quarter.
    """
    per = (invoices.where((F.col("status") == "Paid") & F.col("vendor_id").isNotNull()
                          & F.col("invoice_date").isNotNull())
           .groupBy("vendor_id", quarter_start("invoice_date").alias("quarter"), "platform")
           .agg(F.sum("amount_usd").alias("_spend")))
    main = (per.groupBy("vendor_id", "quarter")
            .agg(F.min_by(F.struct("platform", "_spend"),
                          F.struct(-F.coalesce(F.col("_spend"), F.lit(0)), F.col("platform")))
                 .alias("m"),
                 F.sum("_spend").alias("_total")))
    w = W.partitionBy("vendor_id").orderBy("quarter")
    out = main.select("vendor_id", "quarter", F.col("m.platform").alias("main_platform"),
                      F.col("m._spend").cast(S.MONEY_SUM).alias("main_platform_spend"),
                      ratio_pct(F.col("m._spend"), F.col("_total"), 2).alias("share_pct"))
    prev = F.lag("main_platform").over(w)
    first = F.row_number().over(w) == 1
    return out.select("*", prev.alias("prev_main_platform"),
                      F.when(first, F.lit(False)).otherwise(
                          ~F.col("main_platform").eqNullSafe(prev)).alias("platform_changed"))


def approver_workload(approvals: DataFrame) -> DataFrame:
    """Approval volume, completion, mean duration and SLO compliance per approver and month."""
    days = F.col("days_to_approve")
    out = (approvals.groupBy("approver_type", month_start("submitted_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("processes"),
                F.count(days).alias("completed"),
                F.avg(days.cast("double")).alias("_avg"),
                F.count_if(meets_slo()).alias("_met")))
    return out.select(
        "approver_type", "month", "processes", "completed",
        round_half_up(F.col("_avg"), 1).alias("avg_days_to_approve"),
        round_half_up(F.lit(100.0) * F.col("_met") / F.col("processes"), 1)
        .alias("slo_compliance_pct"))


def quarterly_spend_by_category(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Paid spend per vendor category and quarter, with its share of the quarter."""
    per_id = (invoices.where((F.col("status") == "Paid") & F.col("invoice_date").isNotNull())
              .groupBy("vendor_id", quarter_start("invoice_date").alias("quarter"))
              .agg(F.sum("amount_usd").alias("_spend")))
    cat = unique_vendor_rows(vendors, ["category"])
    out = (per_id.join(cat, "vendor_id", "left")
           .groupBy("quarter", "category").agg(F.sum("_spend").cast(S.MONEY_SUM).alias("spend")))
    # One window partition per quarter holds one row per category.
    total = F.sum("spend").over(W.partitionBy("quarter"))
    return out.select("quarter", "category", "spend",
                      ratio_pct(F.col("spend"), total, 2).alias("share_pct"))


def invoice_cycle_time(invoices: DataFrame) -> DataFrame:
    """Invoice-to-payment days per platform and payment quarter."""
    days = F.datediff("paid_date", "invoice_date")
    rows = invoices.where((F.col("status") == "Paid") & F.col("invoice_date").isNotNull()
                          & F.col("paid_date").isNotNull())
    out = (rows.groupBy("platform", quarter_start("paid_date").alias("quarter"))
           .agg(F.count(F.lit(1)).alias("payments"),
                F.avg(days.cast("double")).alias("_avg"),
                F.min(days).alias("min_days"), F.max(days).alias("max_days")))
    return out.select("platform", "quarter", "payments",
                      round_half_up(F.col("_avg"), 1).alias("avg_days"),
                      F.col("min_days").cast("int"), F.col("max_days").cast("int"))


def vendor_exposure_rank(invoices: DataFrame,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """Vendors ranked by open exposure, with their share of all open exposure."""
    per_vendor = computed_once(open_invoices(invoices).groupBy("vendor_id")
                               .agg(F.sum("amount_usd").cast(S.MONEY_SUM).alias("total_exposure_usd")))
    shared = share_of_total(per_vendor, "total_exposure_usd", per_vendor)
    ranked = global_rank(shared, "total_exposure_usd", "exposure_rank")
    return ranked.select("vendor_id", "total_exposure_usd",
                         F.col("__share_total_exposure_usd").alias("exposure_share_pct"),
                         "exposure_rank")


def discount_opportunity_by_segment(invoices: DataFrame, vendors: DataFrame,
                                    discount_rate: Decimal = DISCOUNT_RATE) -> DataFrame:
    """Paid spend of discount-eligible vendors and its 2% saving, by category and region."""
    per_id = (invoices.where(F.col("status") == "Paid").where(F.col("vendor_id").isNotNull())
              .groupBy("vendor_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_usd").alias("_spend")))
    seg = (unique_vendor_rows(vendors, ["category", "region", "is_discounting_eligible"])
           .where(F.col("is_discounting_eligible")))
    out = (per_id.join(seg, "vendor_id")
           .groupBy("category", "region")
           .agg(F.count(F.lit(1)).alias("vendors"), F.sum("_n").alias("invoice_count"),
                F.sum("_spend").cast(S.MONEY_SUM).alias("spend")))
    return out.withColumn("potential_saving",
                          F.round(F.col("spend") * F.lit(discount_rate), 2).cast(S.MONEY_SUM))


SIZE_BANDS = (
    ("credit", None, Decimal("0")),
    ("small", Decimal("0"), Decimal("1000")),
    ("medium", Decimal("1000"), Decimal("10000")),
    ("large", Decimal("10000"), Decimal("100000")),
    ("very_large", Decimal("100000"), None),
)


def invoice_size_bands(invoices: DataFrame) -> DataFrame:
    """Invoice count and value per amount band and platform, in one pass."""
    amount = F.col("amount_usd")
    band = None
    for name, low, high in SIZE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (amount >= low)
        if high is not None:
            cond = cond & (amount < high)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return (invoices.where(amount.isNotNull())
            .groupBy("platform", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.sum("amount_usd").cast(S.MONEY_SUM).alias("amount")))


def ytd_spend_by_region(invoices: DataFrame) -> DataFrame:
    """Paid spend per region by quarter with a year-to-date total that resets each year."""
    q = quarterly_paid_spend(invoices)
    w = (W.partitionBy("region", F.year("quarter")).orderBy("quarter")
         .rangeBetween(W.unboundedPreceding, W.currentRow))
    return q.select("quarter", "region", "quarterly_spend",
                    F.sum("quarterly_spend").over(w).cast(S.MONEY_SUM_OF_SUMS).alias("ytd_spend"))


def monthly_volume_bridge_filled(invoices: DataFrame) -> DataFrame:
    """Monthly invoice bridge against the true previous calendar month, gaps filled.

    The calendar spans the earliest to the latest invoice month; its size is
    set by the date range, not by the invoice volume.
    """
    monthly = (invoices.where(F.col("invoice_date").isNotNull())
               .groupBy(month_start("invoice_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.sum("amount_usd").cast(S.MONEY_SUM).alias("total_amount")))
    calendar = monthly.agg(F.explode(F.sequence(F.min("month"), F.max("month"),
                                                F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = (calendar.join(monthly, "month", "left")
              .withColumn("invoice_count", F.coalesce(F.col("_n"), F.lit(0)).cast("long")))
    lagged = period_over_period(filled, "month", ["invoice_count", "total_amount"])
    return lagged.select(
        "month", "invoice_count", "total_amount",
        F.col("prev_invoice_count").alias("prev_month_count"),
        F.col("prev_total_amount").alias("prev_month_amount"),
        F.col("invoice_count_change").alias("count_change"),
        F.col("invoice_count_change_pct").alias("pct_change"))


def volume_value_bridge(invoices: DataFrame) -> DataFrame:
    """Split each month's change in invoice value into volume and average-value effects."""
    monthly = (invoices.where(F.col("invoice_date").isNotNull() & F.col("amount_usd").isNotNull())
               .groupBy(month_start("invoice_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("invoice_count"),
                    F.sum("amount_usd").cast(S.MONEY_SUM).alias("total_amount")))
    monthly = monthly.withColumn("_avg", F.col("total_amount").cast("double") / F.col("invoice_count"))
    lagged = period_over_period(monthly, "month", ["invoice_count", "total_amount", "_avg"])
    n, pn = F.col("invoice_count"), F.col("prev_invoice_count")
    a, pa = F.col("_avg"), F.col("prev__avg")
    return lagged.select(
        "month", "invoice_count", "total_amount",
        F.col("total_amount_change").cast("decimal(26,2)").alias("amount_change"),
        ((n - pn).cast("double") * pa).alias("volume_effect"),
        (n.cast("double") * (a - pa)).alias("value_effect"))


def top_discount_targets(invoices: DataFrame, vendors: DataFrame, top: int = 10,
                         discount_rate: Decimal = DISCOUNT_RATE) -> DataFrame:
    """The largest discount-eligible vendor groups by paid spend (ties at the cut kept)."""
    groups = computed_once(vendor_group_spend(invoices, vendors))
    shared = share_of_total(groups, "total_spend_usd", groups)
    eligible = shared.where(F.col("is_discounting_eligible"))
    ranked = global_rank(eligible, "total_spend_usd", "spend_rank")
    return (ranked.where(F.col("spend_rank") <= top).select(
        "vendor_name", "category", "region", "payment_terms_days", "invoice_count",
        "total_spend_usd", F.col("__share_total_spend_usd").alias("spend_share_pct"),
        "spend_rank",
        F.round(F.col("total_spend_usd") * F.lit(discount_rate), 2).cast(S.MONEY_SUM)
        .alias("potential_2pct_saving")))


def vendor_concentration_curve(invoices: DataFrame, core_pct: int = 80) -> DataFrame:
    """Pareto curve of paid spend: position, cumulative share, and the 80% core."""
    per_vendor = computed_once(
        invoices.where((F.col("status") == "Paid") & F.col("vendor_id").isNotNull()
                       & F.col("amount_usd").isNotNull())
        .groupBy("vendor_id").agg(F.sum("amount_usd").cast(S.MONEY_SUM).alias("spend")))
    total = per_vendor.agg(F.sum("spend").cast(S.MONEY_SUM_OF_SUMS)).scalar()
    ordered = global_row_number(per_vendor, "spend", "spend_position",
                                tiebreak=[F.col("vendor_id").asc()],
                                running_sum=("spend", "_cum"))
    cum = F.col("_cum")
    before = cum - F.col("spend")
    share = F.when(total != 0, cum.cast("double") * 100.0 / total.cast("double"))
    in_core = (F.col("spend_position") == 1) | (before * 100 < total * core_pct)
    return ordered.select("vendor_id", "spend", "spend_position",
                          share.alias("cumulative_share_pct"), in_core.alias("in_core"))


def breach_severity_bands(approvals: DataFrame) -> DataFrame:
    """Breaches split into marginal (8-14 days) and severe (15+ days) by region and month."""
    days = F.col("days_to_approve")
    out = (slo_breaches(approvals)
           .groupBy("region", month_start("submitted_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("breach_count"),
                F.count_if(days.between(8, 14)).alias("marginal_count"),
                F.count_if(days >= 15).alias("severe_count")))
    return out.withColumn("severe_share_pct", round_half_up(
        F.lit(100.0) * F.col("severe_count") / F.col("breach_count"), 1))


def payment_timing_flags(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor segment: payments dated before their invoice, and payments after terms.

    Paid invoices are reduced to counts per (vendor id, days to pay) before
    the join, so the comparison with each vendor row's terms runs on a few
    rows per vendor whatever its invoice volume.
    """
    days = F.datediff("paid_date", "invoice_date")
    per = (paid_with_date(invoices)
           .groupBy("vendor_id", days.alias("_days")).agg(F.count(F.lit(1)).alias("_n")))
    v = vendors.select("vendor_id", "category", "region", "is_discounting_eligible",
                       "payment_terms_days")
    joined = per.join(v, "vendor_id")
    late = F.coalesce(F.col("_days") > F.col("payment_terms_days"), F.lit(False))
    return (joined.groupBy("category", "region", "is_discounting_eligible")
            .agg(F.sum("_n").alias("payment_count"),
                 F.coalesce(F.sum(F.when(F.col("_days") < 0, F.col("_n"))), F.lit(0))
                 .cast("long").alias("negative_days_count"),
                 F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("long")
                 .alias("paid_late_count")))


def monthly_paid_spend_by_region(invoices: DataFrame) -> DataFrame:
    """Paid spend per region and month against the region's previous month with spend."""
    monthly = (invoices.where((F.col("status") == "Paid") & F.col("invoice_date").isNotNull())
               .groupBy("region", month_start("invoice_date").alias("month"))
               .agg(F.sum("amount_usd").cast(S.MONEY_SUM).alias("spend")))
    lagged = period_over_period(monthly, "month", ["spend"], keys=["region"])
    return lagged.select("region", "month", "spend", "prev_spend",
                         F.col("spend_change").cast("decimal(26,2)").alias("spend_change"),
                         F.col("spend_change_pct").alias("pct_change"))


def slo_compliance_trend(approvals: DataFrame) -> DataFrame:
    """Monthly SLO compliance per region and its change against the previous reported month."""
    monthly = slo_compliance(approvals).where(F.col("month").isNotNull()).select(
        "region", "month", "slo_compliance_pct")
    lagged = period_over_period(monthly, "month", ["slo_compliance_pct"], keys=["region"])
    return lagged.select(
        "region", "month", "slo_compliance_pct",
        F.col("prev_slo_compliance_pct").alias("prev_compliance_pct"),
        F.round("slo_compliance_pct_change", 1).alias("change_pts"))


def platform_exception_trend(invoices: DataFrame) -> DataFrame:
    """Monthly exception rate per platform and its change against the previous month."""
    monthly = (invoices.where(F.col("invoice_date").isNotNull())
               .groupBy("platform", month_start("invoice_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("total_invoices"),
                    F.count_if(F.col("status").isin("Disputed", "Rejected")).alias("exceptions")))
    monthly = monthly.withColumn("exception_rate_pct", round_half_up(
        F.lit(100.0) * F.col("exceptions") / F.col("total_invoices"), 1))
    lagged = period_over_period(monthly, "month", ["exception_rate_pct"], keys=["platform"])
    return lagged.select(
        "platform", "month", "total_invoices", "exceptions", "exception_rate_pct",
        F.col("prev_exception_rate_pct").alias("prev_rate_pct"),
        F.round("exception_rate_pct_change", 1).alias("change_pts"))

