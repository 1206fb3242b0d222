"""Reports on the raw invoice feed: arrival lag and status history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_start, strict_date, utc_date
from ledgerlens.operators.skew import salted_join
from ledgerlens.operators.versions import previous_values


def feed_arrival_lag(feed: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How many days after the invoice date records arrive, per platform and arrival month.

    The arrival date is the UTC date of ``received_at``; invoice dates that
    fail strict conversion give no lag.
    """
    lag = F.datediff(utc_date("received_at"), strict_date("invoice_date"))
    return (feed.groupBy("platform", month_start(utc_date("received_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(lag).alias("dated_records"),
                 F.count_if(lag > late_after_days).alias("late_records"),
                 F.max(lag).cast("int").alias("max_lag_days")))


def feed_status_changes(feed: DataFrame) -> DataFrame:
    """One row per received record that changes its invoice's status (or is its first).

    Records are ordered per invoice id by arrival, then record id; a re-sent
    record with an unchanged status gives no row. Each invoice's history is
    cut by arrival month (``previous_values``), so an invoice with a huge
    number of records is not ordered in one task.
    """
    rows = feed.select("record_id", "invoice_id", "received_at", "status")
    prev = previous_values(rows, "invoice_id", ["received_at", "record_id"], ["status"],
                           month_start(utc_date("received_at")))
    return (prev.where(F.col("is_first") | ~F.col("status").eqNullSafe(F.col("prev_status")))
            .select("record_id", "invoice_id", "received_at",
                    F.col("prev_status").alias("from_status"),
                    F.col("status").alias("to_status"), "is_first"))


def dispute_resolution_time(feed: DataFrame) -> DataFrame:
    """How long disputes stay open, per platform and month of the dispute.

    Per invoice id, records in arrival order (received_at, then record_id).
    The dispute starts at the invoice's first record with status exactly
    Disputed and ends at the first later record with any other status (NULL
    included). Days are between the UTC arrival dates. Grouped by the
    platform of the disputing record (raw text) and its arrival month:
    ``disputes`` started, ``resolved`` ended, mean days (half away from
    zero, 1 decimal) and most days to resolve. Built from per-invoice
    aggregates and a salted join, with no per-invoice ordering of records.
    """
    rows = feed.where(F.col("invoice_id").isNotNull())
    order = F.struct("received_at", "record_id")
    starts = (rows.where(F.col("status") == "Disputed").groupBy("invoice_id")
              .agg(F.min_by(F.struct("received_at", "record_id", "platform"), order).alias("s"))
              .select("invoice_id", F.col("s.received_at").alias("_start_at"),
                      F.col("s.record_id").alias("_start_id"), F.col("s.platform").alias("platform")))
    later = salted_join(rows.select("invoice_id", "received_at", "record_id", "status"),
                        starts.select("invoice_id", "_start_at", "_start_id"), "invoice_id")
    after = F.struct("received_at", "record_id") > F.struct("_start_at", "_start_id")
    ends = (later.where(after & ~F.coalesce(F.col("status") == "Disputed", F.lit(False)))
            .groupBy("invoice_id").agg(F.min("received_at").alias("_end_at")))
    joined = starts.join(ends, "invoice_id", "left")
    days = F.datediff(utc_date("_end_at"), utc_date("_start_at"))
    out = (joined.groupBy("platform", month_start(utc_date("_start_at")).alias("month"))
           .agg(F.count(F.lit(1)).alias("disputes"), F.count("_end_at").alias("resolved"),
                F.avg(days.cast("double")).alias("_avg"), F.max(days).alias("_max")))
    return out.select("platform", "month", "disputes", "resolved",
                      F.round("_avg", 1).alias("avg_days_to_resolve"),
                      F.col("_max").cast("int").alias("max_days_to_resolve"))
