"""Outliers and suspected duplicate invoices.

Group statistics are computed with one aggregate per group and joined back
on the group key (one row per group on the small side). Candidate duplicate
pairs come from an equi-join on vendor, amount and a coarse date bucket,
never from pairing all invoices of a vendor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.skew import salted_join


def amount_outliers(invoices: DataFrame, min_rows: int = 30, threshold: float = 4.0) -> DataFrame:
    """Invoices whose amount has a z-score above ``threshold`` for their vendor.

    Mean and sample deviation per vendor id over non-NULL amounts; vendors
    with fewer than ``min_rows`` such rows or no spread are skipped.
    """
    rows = invoices.where(F.col("vendor_id").isNotNull() & F.col("amount_usd").isNotNull())
    x = F.col("amount_usd").cast("double")
    stats = (rows.groupBy("vendor_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(x).alias("_mean"),
                  F.stddev_samp(x).alias("_sd"))
             .where((F.col("_n") >= min_rows) & (F.col("_sd") > 0)))
    z = (x - F.col("_mean")) / F.col("_sd")
    return (salted_join(rows, stats, "vendor_id")
            .select("invoice_id", "vendor_id", "amount_usd", z.alias("z_score"))
            .where(F.abs("z_score") > threshold))


def approval_outliers(approvals: DataFrame, sigmas: int = 3) -> DataFrame:
    """Approval events slower than mean + 3 sample deviations of their approver level.

    Mean and deviation come from exact integer sums of the durations, so the
    result does not depend on the order rows are added in.
    """
    days = F.col("days_to_approve")
    rows = approvals.where(days.isNotNull())
    d = days.cast("long")
    stats = (rows.groupBy("approver_type")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(d).alias("_s1"),
                  F.sum(d * d).alias("_s2"))
             .where(F.col("_n") >= 2))
    n = F.col("_n").cast("decimal(38,0)")
    s1 = F.col("_s1").cast("decimal(38,0)")
    s2 = F.col("_s2").cast("decimal(38,0)")
    spread = (n * s2 - s1 * s1).cast("double")
    mean = F.col("_s1").cast("double") / F.col("_n").cast("double")
    sd = F.sqrt(spread / (F.col("_n") * (F.col("_n") - 1)).cast("double"))
    # A NULL approver type is its own group: join on a tagged text key that keeps it apart.
    def group_key(c):
        return F.when(F.col(c).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.col(c)))

    stats = stats.select(group_key("approver_type").alias("_group"), mean.alias("group_mean"),
                         sd.alias("group_stddev"))
    # Few approver levels hold most rows, so the hot levels are spread over salts.
    joined = salted_join(rows.withColumn("_group", group_key("approver_type")), stats, "_group")
    return (joined.where(days > F.col("group_mean") + F.lit(float(sigmas)) * F.col("group_stddev"))
            .select("process_id", "approver_type", "days_to_approve", "group_mean",
                    "group_stddev"))


#: Dates are compared within buckets of 2 ** 3 = 8 days.
BUCKET_BITS = 3


def duplicate_payment_candidates(invoices: DataFrame, max_days: int = 7) -> DataFrame:
    """Pairs of invoices that look like one bill entered twice.

    Same vendor, same non-zero amount, invoice dates at most ``max_days``
    apart, different ids, neither Rejected. Only amounts that a vendor billed
    more than once are looked at further. Their dates are cut into buckets
    wider than ``max_days``, so the later invoice of a pair lies in the
    earlier one's bucket or the next: each invoice meets two buckets through
    an equi-join, and only invoices close in time are ever compared.
    """
    assert 2 ** BUCKET_BITS > max_days
    # A day that is never null needs no further filter, so both sides of the join share one scan.
    bill = ["vendor_id", "amount_usd"]
    rows = (invoices.where(
        F.col("invoice_id").isNotNull() & F.col("vendor_id").isNotNull()
        & F.col("invoice_date").isNotNull() & F.col("amount_usd").isNotNull()
        & (F.col("amount_usd") != 0)
        & F.coalesce(F.col("status") != "Rejected", F.lit(True)))
        .select("invoice_id", *bill,
                F.coalesce(F.unix_date("invoice_date"), F.lit(0)).alias("day")))
    several = rows.groupBy(*bill).count().where("count > 1").select(*bill)
    rows = rows.distinct().join(several, bill, "left_semi")
    bucket = F.shiftright("day", BUCKET_BITS)
    earlier = rows.select(F.col("invoice_id").alias("id_a"), *bill, F.col("day").alias("day_a"), bucket.alias("bucket"))
    later = rows.select(F.col("invoice_id").alias("id_b"), *bill, F.col("day").alias("day_b"),
                        F.explode(F.array(bucket - 1, bucket)).alias("bucket"))
    apart = F.col("day_b") - F.col("day_a")
    pairs = (earlier.join(later, [*bill, "bucket"])
             .where((F.col("id_a") != F.col("id_b")) & apart.between(0, max_days))
             .select(F.least("id_a", "id_b").alias("invoice_id_a"), F.greatest("id_a", "id_b").alias("invoice_id_b"),
                     *bill, apart.alias("days_apart")))
    pick = F.min_by(F.struct("vendor_id", "amount_usd"),
                    F.struct("days_apart", "vendor_id", "amount_usd"))
    return (pairs.groupBy("invoice_id_a", "invoice_id_b")
            .agg(pick.alias("p"), F.min("days_apart").alias("days_apart"))
            .select("invoice_id_a", "invoice_id_b", "p.vendor_id", "p.amount_usd", "days_apart"))


def duplicate_invoice_clusters(invoices: DataFrame, max_days: int = 7) -> DataFrame:
    """Clusters of suspected duplicates: ids linked by candidate pairs, directly or in chains."""
    pairs = duplicate_payment_candidates(invoices, max_days)
    labels = connected_components(pairs, "invoice_id_a", "invoice_id_b")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("invoice_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))
