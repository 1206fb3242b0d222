"""Runnable jobs: read the source tables from a folder, return the result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, reads the
sources it needs with their declared schemas, and returns a lazy DataFrame.
Jobs that must persist tables (loads, merges, streams) write under the
folder given as ``out_dir``, or under the session's shared folder
(``spark.checkpoint.dir``) when none is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import anomalies as A
from ledgerlens.plans import feed as FD
from ledgerlens.plans import governance as G
from ledgerlens.plans import insights as I
from ledgerlens.plans import lifecycle as LC
from ledgerlens.plans import loads as L
from ledgerlens.plans import models as M
from ledgerlens.plans import payables as P
from ledgerlens.plans import reports as R
from ledgerlens.plans import summaries as SM
from ledgerlens.session import job_dir
from ledgerlens.streaming import approvals as ST_APPROVALS
from ledgerlens.streaming import feed as ST_FEED
from ledgerlens.streaming import reports as ST_REPORTS
from ledgerlens.sources import (
    read_approval_invoices,
    read_approval_log,
    read_invoice_feed,
    read_invoices,
    read_vendor_master,
)


def invoice_aging(spark: SparkSession, tables_dir: str,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Open exposure per vendor in four overdue-age buckets."""
    return R.invoice_aging(read_invoices(spark, tables_dir), as_of)


def slo_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval SLO compliance and mean approval time by region and month."""
    return R.slo_compliance(read_approval_log(spark, tables_dir))


def monthly_volume_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly invoice count and value against the previous month with invoices."""
    return R.monthly_volume_bridge(read_invoices(spark, tables_dir))


def vendor_spend_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid spend per vendor group with share, rank and 2% discount opportunity."""
    return R.vendor_spend_concentration(read_invoices(spark, tables_dir),
                                        read_vendor_master(spark, tables_dir))


def platform_exception_rate(spark: SparkSession, tables_dir: str,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Disputed, rejected and overdue counts and exception rate per platform."""
    return R.platform_exception_rate(read_invoices(spark, tables_dir), as_of)


def slo_breach_root_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breach count and severity by region, platform and approver level."""
    return R.slo_breach_root_cause(read_approval_log(spark, tables_dir))


def cumulative_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly paid spend per region and its never-resetting running total."""
    return R.cumulative_spend(read_invoices(spark, tables_dir))


def payment_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days to pay, terms and early-payment rate per vendor segment."""
    return R.payment_behaviour(read_invoices(spark, tables_dir),
                               read_vendor_master(spark, tables_dir))


# Governance checks of the raw sources.

def vendors_without_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor master records missing the required vendor name."""
    return G.vendors_without_name(read_vendor_master(spark, tables_dir))


def duplicate_invoice_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice ids that are NULL or repeated, exact repeats told from conflicts."""
    return G.duplicate_invoice_keys(read_invoices(spark, tables_dir))


def duplicate_vendor_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor ids that are NULL or repeated, with the span of update times."""
    return G.duplicate_vendor_keys(read_vendor_master(spark, tables_dir))


def duplicate_process_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval process ids logged more than once."""
    return G.duplicate_process_keys(read_approval_log(spark, tables_dir))


def orphan_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices naming a vendor absent from the vendor master."""
    return G.orphan_invoices(read_invoices(spark, tables_dir),
                             read_vendor_master(spark, tables_dir))


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the allowed code lists in the three source tables."""
    return G.domain_violations(read_vendor_master(spark, tables_dir),
                               read_invoices(spark, tables_dir),
                               read_approval_log(spark, tables_dir))


def overlong_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values longer than their declared column lengths."""
    return G.overlong_values(read_vendor_master(spark, tables_dir),
                             read_invoices(spark, tables_dir),
                             read_approval_log(spark, tables_dir))


def data_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violated load rules per source table."""
    return G.data_quality_scorecard(read_vendor_master(spark, tables_dir),
                                    read_invoices(spark, tables_dir),
                                    read_approval_log(spark, tables_dir))


def invoice_consistency_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose status, dates and amount contradict each other."""
    return G.invoice_consistency_flags(read_invoices(spark, tables_dir))


def invoice_vendor_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose region or platform differs from their vendor's."""
    return G.invoice_vendor_mismatch(read_invoices(spark, tables_dir),
                                     read_vendor_master(spark, tables_dir))


def approval_duration_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval events whose stored duration disagrees with their dates."""
    return G.approval_duration_mismatch(read_approval_log(spark, tables_dir))


def vendor_master_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor id, its most recently updated record."""
    return G.vendor_master_latest(read_vendor_master(spark, tables_dir))


# Further reports.

def aging_by_vendor_segment(spark: SparkSession, tables_dir: str,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Open exposure in overdue buckets by vendor category and region."""
    return I.aging_by_vendor_segment(read_invoices(spark, tables_dir),
                                     read_vendor_master(spark, tables_dir), as_of)


def overdue_pending_invoices(spark: SparkSession, tables_dir: str,
                             as_of: dt.date | str | None = None) -> DataFrame:
    """Escalation list of pending invoices past their due date."""
    return I.overdue_pending_invoices(read_invoices(spark, tables_dir), as_of)


def missed_early_payment_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per eligible vendor, paid invoices that missed the early-payment discount."""
    return I.missed_early_payment_discount(read_invoices(spark, tables_dir),
                                           read_vendor_master(spark, tables_dir))


def month_end_exposure(spark: SparkSession, tables_dir: str,
                       start: dt.date | str = "2021-01-01",
                       end: dt.date | str = "2024-12-31") -> DataFrame:
    """Outstanding and overdue balances at each month end of a range."""
    return I.month_end_exposure(read_invoices(spark, tables_dir), start, end)


def month_end_aging(spark: SparkSession, tables_dir: str,
                    start: dt.date | str = "2021-01-01",
                    end: dt.date | str = "2024-12-31") -> DataFrame:
    """Open exposure at each month end of a range, split by overdue age."""
    return I.month_end_aging(read_invoices(spark, tables_dir), start, end)


def days_payable_outstanding(spark: SparkSession, tables_dir: str,
                             start: dt.date | str = "2021-01-01",
                             end: dt.date | str = "2024-12-31") -> DataFrame:
    """Days payable outstanding per invoice region at each month end of a range."""
    return I.days_payable_outstanding(read_invoices(spark, tables_dir), start, end)


def discount_capture_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per eligible vendor and quarter, the share of payments that earned the discount."""
    return I.discount_capture_rate(read_invoices(spark, tables_dir),
                                   read_vendor_master(spark, tables_dir))


def lookalike_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor ids whose names match another id's after folding case and spaces."""
    return G.lookalike_vendors(read_vendor_master(spark, tables_dir))


def vendor_name_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor names that differ by one typing error, borne by different vendor ids."""
    return G.vendor_name_typos(read_vendor_master(spark, tables_dir))


def vendor_master_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor id, each record that changes an attribute of the previous one."""
    return G.vendor_master_changes(read_vendor_master(spark, tables_dir))


def approval_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open approval processes per region at each day end."""
    return I.approval_backlog_by_day(read_approval_log(spark, tables_dir))


def platform_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and quarter, the main platform by paid spend and whether it changed."""
    return I.platform_migration(read_invoices(spark, tables_dir))


def approver_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval volume, completion, duration and compliance per approver level and month."""
    return I.approver_workload(read_approval_log(spark, tables_dir))


def quarterly_spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid spend per vendor category and quarter with its share of the quarter."""
    return I.quarterly_spend_by_category(read_invoices(spark, tables_dir),
                                         read_vendor_master(spark, tables_dir))


def invoice_cycle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice-to-payment days per platform and payment quarter."""
    return I.invoice_cycle_time(read_invoices(spark, tables_dir))


def vendor_exposure_rank(spark: SparkSession, tables_dir: str,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """Vendors ranked by open exposure with their share of the total."""
    return I.vendor_exposure_rank(read_invoices(spark, tables_dir), as_of)


def discount_opportunity_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible vendors' paid spend and 2% saving by category and region."""
    return I.discount_opportunity_by_segment(read_invoices(spark, tables_dir),
                                             read_vendor_master(spark, tables_dir))


def invoice_size_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice count and value per amount band and platform."""
    return I.invoice_size_bands(read_invoices(spark, tables_dir))


def ytd_spend_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly paid spend per region with a year-to-date total that resets yearly."""
    return I.ytd_spend_by_region(read_invoices(spark, tables_dir))


def monthly_volume_bridge_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bridge against the true previous calendar month, gaps filled."""
    return I.monthly_volume_bridge_filled(read_invoices(spark, tables_dir))


def volume_value_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly value change split into volume and average-value effects."""
    return I.volume_value_bridge(read_invoices(spark, tables_dir))


def top_discount_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest discount-eligible vendor groups by paid spend."""
    return I.top_discount_targets(read_invoices(spark, tables_dir),
                                  read_vendor_master(spark, tables_dir))


def vendor_concentration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pareto curve of paid spend per vendor."""
    return I.vendor_concentration_curve(read_invoices(spark, tables_dir))


def breach_severity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLO breaches split into marginal and severe by region and month."""
    return I.breach_severity_bands(read_approval_log(spark, tables_dir))


def payment_timing_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor segment, payments before invoice date and payments after terms."""
    return I.payment_timing_flags(read_invoices(spark, tables_dir),
                                  read_vendor_master(spark, tables_dir))


def monthly_paid_spend_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid spend per region and month against the previous month with spend."""
    return I.monthly_paid_spend_by_region(read_invoices(spark, tables_dir))


def slo_compliance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly SLO compliance per region with the change against the previous month."""
    return I.slo_compliance_trend(read_approval_log(spark, tables_dir))


def platform_exception_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly exception rate per platform with the change against the previous month."""
    return I.platform_exception_trend(read_invoices(spark, tables_dir))


# Loads into the star schema.

def _out(spark: SparkSession, out_dir: str | None, tables_dir: str, job: str) -> str:
    """The given output folder, or this job's own folder under the shared folder."""
    return (out_dir or job_dir(spark, job, tables_dir)).rstrip("/")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing any earlier attempt) and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _load_options(path: str, strict: bool) -> dict:
    """Check the rows once, keep them beside the target table, and stop on rejected rows if ``strict``."""
    return {"on_error": "raise" if strict else "quarantine",
            "store": lambda checked: write_table(checked, f"{path}_checked")}


def conform_invoice_feed_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record converted to the declared invoice types, failures listed."""
    return L.conform_invoice_feed_types(read_invoice_feed(spark, tables_dir))


def load_vendor_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          strict: bool = False) -> DataFrame:
    """Write the vendor dimension and its quarantine; return the written dimension."""
    out = _out(spark, out_dir, tables_dir, "load_vendor_dimension")
    accepted, rejected = L.vendor_dimension(read_vendor_master(spark, tables_dir,
                                                               with_defaults=True),
                                            **_load_options(f"{out}/dim_vendor", strict))
    write_table(rejected, f"{out}/dim_vendor_quarantine")
    return write_table(accepted, f"{out}/dim_vendor")


def load_invoice_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      partition_by_status: bool = False, strict: bool = False,
                      vendors: DataFrame | None = None) -> DataFrame:
    """Load vendors, then the current feed versions checked against them.

    Writes the invoice fact (optionally partitioned by status) and its
    quarantine beside it; returns the written fact.
    """
    out = _out(spark, out_dir, tables_dir, "load_invoice_fact")
    if vendors is None:
        vendors = load_vendor_dimension(spark, tables_dir, out, strict=strict)
    accepted, rejected = L.invoice_fact(read_invoice_feed(spark, tables_dir),
                                        vendors.select("vendor_id"), **_load_options(f"{out}/fact_invoice", strict))
    write_table(rejected, f"{out}/fact_invoice_quarantine")
    fact = write_table(accepted, f"{out}/fact_invoice",
                       ["status"] if partition_by_status else None)
    return fact.select(*accepted.columns)


def invoice_feed_rejections(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Run the invoice load and return its quarantine: one row per record and reason."""
    out = _out(spark, out_dir, tables_dir, "invoice_feed_rejections")
    load_invoice_fact(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/fact_invoice_quarantine")


def load_approval_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Write the SLO fact and its quarantine; return the written fact."""
    out = _out(spark, out_dir, tables_dir, "load_approval_fact")
    accepted, rejected = L.approval_fact(read_approval_log(spark, tables_dir,
                                                           with_defaults=True),
                                         **_load_options(f"{out}/fact_slo_log", strict))
    write_table(rejected, f"{out}/fact_slo_log_quarantine")
    return write_table(accepted, f"{out}/fact_slo_log")


def build_date_dimension(spark: SparkSession, start: dt.date | str = "2020-01-01",
                         end: dt.date | str = "2025-12-31",
                         out_dir: str | None = None) -> DataFrame:
    """Write the calendar dimension for a date range; return it."""
    dates = L.date_dimension(spark, start, end)
    if out_dir is None:
        return dates
    return write_table(dates, f"{out_dir.rstrip('/')}/dim_date")


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar dimension over the invoice snapshot's date range.

    One row per date from the earliest to the latest invoice date, with
    calendar quarter, full month name, ISO week and month-end flag.
    """
    span = (read_invoices(spark, tables_dir).where("invoice_date is not null")
            .agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi")))
    dates = span.select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    return L.calendar_attributes(dates)


def load_star_schema(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     strict: bool = False, calendar_start: dt.date | str = "2020-01-01",
                     calendar_end: dt.date | str = "2025-12-31") -> DataFrame:
    """Load vendors, invoices (against those vendors), approvals and the calendar.

    Returns accepted and rejected row counts per target table. In strict
    mode the first table with a rejected row stops the load.
    """
    out = _out(spark, out_dir, tables_dir, "load_star_schema")
    vendors = load_vendor_dimension(spark, tables_dir, out, strict=strict)
    invoices = load_invoice_fact(spark, tables_dir, out, strict=strict, vendors=vendors)
    approvals = load_approval_fact(spark, tables_dir, out, strict=strict)
    dates = build_date_dimension(spark, calendar_start, calendar_end, out)
    vendor_in = read_vendor_master(spark, tables_dir).count()
    feed_in = read_invoice_feed(spark, tables_dir).count()
    approval_in = read_approval_log(spark, tables_dir).count()
    v_ok, i_ok, a_ok, d_ok = vendors.count(), invoices.count(), approvals.count(), dates.count()
    i_bad = (spark.read.parquet(f"{out}/fact_invoice_quarantine")
             .select("record_id").distinct().count())
    rows = [
        ("dim_vendor", vendor_in, v_ok, vendor_in - v_ok),
        ("fact_invoice", feed_in, i_ok, i_bad),
        ("fact_slo_log", approval_in, a_ok, approval_in - a_ok),
        ("dim_date", d_ok, d_ok, 0),
    ]
    return spark.createDataFrame(
        rows, "table_name string, input_rows bigint, accepted_rows bigint, rejected_rows bigint")


def merge_invoice_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the feed's accepted current versions into the invoice snapshot.

    Writes the merged snapshot as a new table (the input snapshot is never
    overwritten) and returns it.
    """
    out = _out(spark, out_dir, tables_dir, "merge_invoice_feed")
    accepted = load_invoice_fact(spark, tables_dir, out)
    merged = L.merge_snapshot(read_invoices(spark, tables_dir), accepted)
    return write_table(merged, f"{out}/invoices_merged").select(*merged.columns)


# Invoices, their approvals and their payments.

def _approval_sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_invoices(spark, tables_dir), read_approval_invoices(spark, tables_dir),
            read_approval_log(spark, tables_dir))


def load_invoice_lifecycle(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each invoice's dates from issue to payment and the days between; return the table."""
    out = _out(spark, out_dir, tables_dir, "load_invoice_lifecycle")
    return write_table(LC.invoice_lifecycle(*_approval_sources(spark, tables_dir)), f"{out}/invoice_lifecycle")


def payments_without_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments never submitted for approval, still waiting for it, or made before it."""
    return LC.payments_without_approval(*_approval_sources(spark, tables_dir))


def late_payment_root_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late payments per platform by whether the invoice's approval met its SLO."""
    return LC.late_payment_root_cause(*_approval_sources(spark, tables_dir))


def approval_sla_by_vendor_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval SLO compliance by the vendor category of the approved invoices."""
    return LC.approval_sla_by_vendor_segment(
        read_approval_log(spark, tables_dir), read_approval_invoices(spark, tables_dir),
        read_invoices(spark, tables_dir), read_vendor_master(spark, tables_dir))


def payables_rollforward(spark: SparkSession, tables_dir: str, start: dt.date | str,
                         end: dt.date | str) -> DataFrame:
    """Opening payables, invoices, payments and closing payables per region and month."""
    return LC.payables_rollforward(read_invoices(spark, tables_dir), start, end)


def spend_cube(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write paid spend with every subtotal by quarter, region and vendor category; return the table."""
    out = _out(spark, out_dir, tables_dir, "spend_cube")
    return write_table(LC.spend_cube(read_invoices(spark, tables_dir), read_vendor_master(spark, tables_dir)),
                       f"{out}/spend_cube")


def vendor_movement_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change in invoice value by vendor movement."""
    return LC.vendor_movement_bridge(read_invoices(spark, tables_dir))


def invoice_change_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the invoice load and list what its accepted versions change in the snapshot."""
    out = _out(spark, out_dir, tables_dir, "invoice_change_audit")
    return LC.invoice_change_audit(read_invoices(spark, tables_dir), load_invoice_fact(spark, tables_dir, out))


REPORT_PACK = (
    "invoice_aging", "slo_compliance", "monthly_volume_bridge", "vendor_spend_concentration",
    "platform_exception_rate", "slo_breach_root_cause", "cumulative_spend", "payment_behaviour",
)


def monthly_reporting_pack(spark: SparkSession, tables_dir: str,
                           as_of: dt.date | str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Load the star, run the eight reports on it as of a date, write each to its folder.

    Returns one row per report with its folder and row count.
    """
    out = _out(spark, out_dir, tables_dir, "monthly_reporting_pack")
    load_star_schema(spark, tables_dir, out)
    vendors = spark.read.parquet(f"{out}/dim_vendor")
    invoices = spark.read.parquet(f"{out}/fact_invoice")
    approvals = spark.read.parquet(f"{out}/fact_slo_log")
    built = {
        "invoice_aging": R.invoice_aging(invoices, as_of),
        "slo_compliance": R.slo_compliance(approvals),
        "monthly_volume_bridge": R.monthly_volume_bridge(invoices),
        "vendor_spend_concentration": R.vendor_spend_concentration(invoices, vendors),
        "platform_exception_rate": R.platform_exception_rate(invoices, as_of),
        "slo_breach_root_cause": R.slo_breach_root_cause(approvals),
        "cumulative_spend": R.cumulative_spend(invoices),
        "payment_behaviour": R.payment_behaviour(invoices, vendors),
    }
    rows = []
    for name in REPORT_PACK:
        path = f"{out}/reports/{name}"
        written = write_table(built[name], path)
        rows.append((name, path, written.count()))
    return spark.createDataFrame(rows, "report string, path string, row_count bigint")


# Outliers, duplicates, approximate summaries and feed history.

def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose amount is extreme for their vendor (z-score above 4)."""
    return A.amount_outliers(read_invoices(spark, tables_dir))


def approval_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval events slower than mean + 3 deviations for their approver level."""
    return A.approval_outliers(read_approval_log(spark, tables_dir))


def duplicate_payment_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice pairs that look like the same bill entered twice."""
    return A.duplicate_payment_candidates(read_invoices(spark, tables_dir))


def duplicate_invoice_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspected duplicate invoices grouped into connected clusters."""
    return A.duplicate_invoice_clusters(read_invoices(spark, tables_dir))


def approval_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate approval-time percentiles per region and approver level."""
    return SM.approval_duration_quantiles(read_approval_log(spark, tables_dir))


def invoice_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate invoice-amount percentiles per platform."""
    return SM.invoice_amount_quantiles(read_invoices(spark, tables_dir))


def distinct_vendors_per_platform_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vendors per platform and month."""
    return SM.distinct_vendors_per_platform_month(read_invoices(spark, tables_dir))


def heavy_hitter_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors holding at least one percent of all invoice rows."""
    return SM.heavy_hitter_vendors(read_invoices(spark, tables_dir))


def feed_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival lag of feed records per platform and arrival month."""
    return FD.feed_arrival_lag(read_invoice_feed(spark, tables_dir))


def dispute_resolution_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from an invoice's first dispute to its next other status, per platform and month."""
    return FD.dispute_resolution_time(read_invoice_feed(spark, tables_dir))


def feed_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status history of each invoice from the feed."""
    return FD.feed_status_changes(read_invoice_feed(spark, tables_dir))


# Streaming jobs (run to the end of the available input, resumable).

def stream_invoice_feed_ingest(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the invoice fact with upserts; return the fact."""
    return ST_FEED.stream_invoice_feed_ingest(spark, tables_dir, out_dir)


def stream_slo_compliance(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Stream the approval log into the live monthly SLO compliance report."""
    return ST_APPROVALS.stream_slo_compliance(spark, tables_dir, out_dir)


def stream_breach_alerts(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Stream the approval log and raise one alert per breaching process."""
    return ST_APPROVALS.stream_breach_alerts(spark, tables_dir, out_dir)


def stream_daily_feed_volume(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Stream the feed into daily record and distinct-invoice counts per platform."""
    return ST_FEED.stream_daily_feed_volume(spark, tables_dir, out_dir)


def stream_open_exposure(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Stream the feed into open exposure per vendor by latest invoice version."""
    return ST_FEED.stream_open_exposure(spark, tables_dir, out_dir)


def refresh_reports_from_feed(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Bring the six invoice reports up to date with the feed records received since the last run."""
    return ST_REPORTS.refresh_reports_from_feed(spark, tables_dir, as_of, out_dir)


# Predictive jobs.

def slo_breach_model(spark: SparkSession, tables_dir: str,
                     cutoff: dt.date | str = "2024-07-01") -> DataFrame:
    """Breach probability of approval events submitted from the cutoff on."""
    return M.slo_breach_model(read_approval_log(spark, tables_dir), cutoff)


def late_payment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each open invoice is paid after its due date."""
    return M.late_payment_model(read_invoices(spark, tables_dir),
                                read_vendor_master(spark, tables_dir))


def spend_forecast(spark: SparkSession, tables_dir: str, horizon: int = 4) -> DataFrame:
    """Paid spend forecast per region for the quarters after the data ends."""
    return M.spend_forecast(read_invoices(spark, tables_dir), horizon)


def payment_run_forecast(spark: SparkSession, tables_dir: str,
                         as_of: dt.date | str | None = None, weeks: int = 13) -> DataFrame:
    """Expected cash out per week from open invoices and vendors' usual lateness."""
    return M.payment_run_forecast(read_invoices(spark, tables_dir), as_of, weeks)


def vendor_payment_segments(spark: SparkSession, tables_dir: str, segments: int = 4) -> DataFrame:
    """Vendor behaviour segments by spend, volume, days to pay and early payment."""
    return M.vendor_payment_segments(read_invoices(spark, tables_dir),
                                     read_vendor_master(spark, tables_dir), segments)


def load_invoice_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each invoice with the vendor terms in force on its date; return the table."""
    out = _out(spark, out_dir, tables_dir, "load_invoice_terms")
    return write_table(P.invoice_terms(read_invoices(spark, tables_dir), read_vendor_master(spark, tables_dir)),
                       f"{out}/invoice_terms")


def credit_memo_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open credit memos set against the vendor's open invoices, and what stays owed or unused."""
    return P.credit_memo_allocation(read_invoices(spark, tables_dir))


def time_to_payment_curve(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Share of invoices still unpaid after each number of days, per vendor segment."""
    return P.time_to_payment_curve(read_invoices(spark, tables_dir), read_vendor_master(spark, tables_dir), as_of)
