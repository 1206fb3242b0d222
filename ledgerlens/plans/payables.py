"""What is owed on which terms: terms in force, credit memos set off, and how fast invoices are paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.functions import as_of_date, is_open, utc_date
from ledgerlens.operators.skew import salted_join

TERMS = ["category", "region", "payment_terms_days", "is_discounting_eligible"]


def invoice_terms(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each invoice with the vendor record in force on its invoice date.

    A record is in force from the UTC date of its ``updated_at`` until the
    vendor's next one; the last of a date counts. The search runs over the
    distinct dates of each vendor's invoices and records, which the calendar
    bounds, so a vendor with a large share of all invoices is no larger a group
    than any other. Invoices then join their (vendor, date), which splits such a
    vendor over its dates.
    """
    known = F.col("vendor_id").isNotNull()
    versions = (vendors.where(known).groupBy("vendor_id", utc_date("updated_at").alias("day"))
                .agg(F.max(F.struct("updated_at", *TERMS)).alias("version")))
    wanted = invoices.where(known & F.col("invoice_date").isNotNull()).select("vendor_id", F.col("invoice_date").alias("day"))
    nothing = F.lit(None).cast(versions.schema["version"].dataType)
    by_day = W.partitionBy("vendor_id").orderBy("day").rangeBetween(W.unboundedPreceding, W.currentRow)
    in_force = (wanted.distinct().select("*", nothing.alias("version"), F.lit(True).alias("wanted"))
                .unionByName(versions.withColumn("wanted", F.lit(False)))
                .withColumn("version", F.last("version", ignorenulls=True).over(by_day))
                .where("wanted and version is not null")
                .select(F.struct("vendor_id", "day").alias("key"), "version"))
    key = F.when(known & F.col("invoice_date").isNotNull(), F.struct("vendor_id", F.col("invoice_date").alias("day")))
    rows = invoices.select("invoice_id", "vendor_id", "invoice_date", "due_date", key.alias("key"))
    gap = F.datediff("due_date", "invoice_date") - F.col("version.payment_terms_days")
    return (salted_join(rows, in_force, "key", "left")
            .select("invoice_id", "vendor_id", "invoice_date", "due_date",
                    F.col("version.updated_at").alias("version_updated_at"), *[F.col(f"version.{c}").alias(c) for c in TERMS],
                    gap.cast("int").alias("terms_gap_days")))


def _positions(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each item lies when a vendor's credits, and its bills, are laid end to end by date.

    Also returns the daily totals: items are ordered within a day, days within a vendor.
    """
    side = ["vendor_id", "is_credit"]
    days = rows.groupBy(*side, "day").agg(F.sum("size").alias("total"))
    until = F.sum("total").over(W.partitionBy(*side).orderBy("day"))
    days = days.select(*side, "day", (until - F.col("total")).alias("day_start"), until.alias("day_end"))
    order = W.partitionBy(*side, "day").orderBy(F.asc_nulls_first("invoice_id"), "amount_usd")
    within = F.sum("size").over(order.rowsBetween(W.unboundedPreceding, W.currentRow))
    placed = (rows.withColumn("within", within).join(days, [*side, "day"])
              .withColumn("stop", F.col("day_start") + F.col("within"))
              .select(*side, "invoice_id", (F.col("stop") - F.col("size")).alias("start"), "stop"))
    return placed, days


def credit_memo_allocation(invoices: DataFrame) -> DataFrame:
    """Open credit memos set against each vendor's open invoices, both oldest first.

    Laid end to end, credits and bills of a vendor cover ranges of money, and
    those that overlap are set off. The ranges are cut wherever a day begins on
    either side, so one unit of work holds one day's credits and one day's bills
    of a vendor, however many it has in all. What lies beyond the smaller total
    stays owed or unused.
    """
    rows = (invoices.where(is_open() & (F.col("amount_usd") != 0))
            .select("vendor_id", "invoice_id", "amount_usd", (F.col("amount_usd") < 0).alias("is_credit"),
                    F.abs("amount_usd").cast("decimal(27,2)").alias("size"),
                    F.coalesce(F.unix_date("invoice_date"), F.lit(-(2**31))).alias("day")))
    placed, days = _positions(rows.where("vendor_id is not null"))
    total = lambda of: F.coalesce(F.max(F.when(of, F.col("day_end"))), F.lit(0).cast("decimal(27,2)"))
    vendors = days.groupBy("vendor_id").agg(F.array_sort(F.collect_set("day_start")).alias("cuts"),
                                            F.least(total(F.col("is_credit")), total(~F.col("is_credit"))).alias("both"))
    items = salted_join(placed, vendors, "vendor_id")

    start, stop = F.col("start"), F.least("stop", "both")
    edges = F.filter("cuts", lambda c: (c > start) & (c < stop))
    parts = F.arrays_zip(F.concat(F.array(start), edges).alias("low"), F.concat(edges, F.array(stop)).alias("high"))
    cell = F.array_max(F.filter("cuts", lambda c: c <= F.col("part.low")))
    party = F.struct(start.alias("start"), "invoice_id")
    cut = (items.where(start < F.col("both")).withColumn("part", F.explode(parts))
           .select("vendor_id", cell.alias("cell"), "part.low", "part.high",
                   F.when(F.col("is_credit"), party).alias("credit"), F.when(~F.col("is_credit"), party).alias("bill"))
           .groupBy("vendor_id", "cell", "low").agg(F.max("high").alias("high"), F.max("credit").alias("credit"),
                                                    F.max("bill").alias("bill")))
    here = W.partitionBy("vendor_id", "cell")
    along = here.orderBy("low").rowsBetween(W.unboundedPreceding, W.currentRow)
    until = F.coalesce(F.lead("low").over(here.orderBy("low")), F.max("high").over(here))
    applied = (cut.select("vendor_id", F.last("credit", True).over(along).alias("credit"),
                          F.last("bill", True).over(along).alias("bill"), (until - F.col("low")).alias("amount"))
               .groupBy("vendor_id", "credit", "bill").agg(F.sum("amount").alias("amount"))
               .select("vendor_id", F.lit("applied").alias("kind"), F.col("credit.invoice_id").alias("credit_id"),
                       F.col("bill.invoice_id").alias("bill_id"), "amount"))

    def left_over(rest: DataFrame, amount: Column) -> DataFrame:
        named = lambda of: F.when(of, F.col("invoice_id"))
        return rest.select("vendor_id", F.when(F.col("is_credit"), "unused").otherwise("owed").alias("kind"),
                           named(F.col("is_credit")).alias("credit_id"), named(~F.col("is_credit")).alias("bill_id"),
                           amount.alias("amount"))

    return (applied.unionByName(left_over(items.where("stop > both"), F.col("stop") - F.greatest("start", "both")))
            .unionByName(left_over(rows.where("vendor_id is null"), F.col("size")))
            .withColumn("amount", F.col("amount").cast("decimal(15,2)")))


def time_to_payment_curve(invoices: DataFrame, vendors: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Share of invoices still unpaid after each number of days, per vendor segment (Kaplan-Meier).

    Open invoices count as unpaid for as long as they have been observed.
    Invoices are counted per vendor and number of days before they meet the
    vendor records, and a segment's curve has at most one row a day.
    """
    today = as_of_date(as_of)
    paid = F.col("status") == "Paid"
    done = paid & (F.col("paid_date") <= today)
    days = F.when(done, F.datediff("paid_date", "invoice_date")).otherwise(F.datediff(today, F.col("invoice_date")))
    segment = ["category", "region", "is_discounting_eligible"]
    seen = (invoices.where((F.col("invoice_date") <= today) & ((paid & F.col("paid_date").isNotNull()) | is_open()))
            .groupBy("vendor_id", days.cast("int").alias("days"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(done).alias("payments")))
    records = vendors.groupBy("vendor_id", *segment).agg(F.count(F.lit(1)).alias("records"))
    counted = (seen.join(records, "vendor_id").groupBy(*segment, "days")
               .agg(F.sum(F.col("pairs") * F.col("records")).alias("pairs"),
                    F.sum(F.col("payments") * F.col("records")).alias("payments")))
    later = W.partitionBy(*segment).orderBy(F.desc("days"))
    until = W.partitionBy(*segment).orderBy("days").rowsBetween(W.unboundedPreceding, W.currentRow)
    stays = 1 - F.col("payments") / F.col("at_risk")
    return (counted.withColumn("at_risk", F.sum("pairs").over(later)).where("payments > 0")
            .select(*segment, "days", "at_risk", "payments", F.product(stays).over(until).alias("unpaid_share")))
