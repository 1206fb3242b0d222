"""Declared shapes of the source tables and of the star schema.

The star schema has two dimensions (vendors, calendar) and two facts
(invoices, approval events). Source tables arrive dirty; the load jobs in
``plans.loads`` admit only rows that satisfy the rules declared here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed values of the constrained code columns. Comparison is exact:
# case and spaces matter, and NULL is allowed.
REGIONS = ("APAC", "EMEA", "AMER")
PLATFORMS = ("SAP Ariba", "Coupa", "Tungsten Network", "Legacy ERP", "Other")
STATUSES = ("Paid", "Approved", "Pending", "Disputed", "Rejected")
APPROVER_TYPES = ("Manager", "Director", "VP", "MD")

# Maximum lengths in characters (code points) of the text columns.
VENDOR_LIMITS = {
    "vendor_id": 10,
    "vendor_name": 200,
    "category": 100,
    "region": 10,
    "platform": 100,
}
INVOICE_LIMITS = {
    "invoice_id": 15,
    "vendor_id": 10,
    "platform": 100,
    "status": 20,
    "region": 10,
    "invoice_type": 30,
}
APPROVAL_LIMITS = {
    "process_id": 15,
    "region": 10,
    "platform": 100,
    "approver_type": 50,
}

# Constrained code columns per source table.
VENDOR_DOMAINS = {"region": REGIONS, "platform": PLATFORMS}
INVOICE_DOMAINS = {"platform": PLATFORMS, "status": STATUSES, "region": REGIONS}
APPROVAL_DOMAINS = {"region": REGIONS, "platform": PLATFORMS, "approver_type": APPROVER_TYPES}

# Values supplied when an input omits the column altogether. An explicit
# NULL in a present column stays NULL.
VENDOR_DEFAULTS = {"is_discounting_eligible": False}
APPROVAL_DEFAULTS = {"slo_target_days": 7}

MONEY = T.DecimalType(15, 2)
MONEY_SUM = T.DecimalType(25, 2)
MONEY_SUM_OF_SUMS = T.DecimalType(35, 2)

# Raw sources as delivered.
VENDOR_MASTER = T.StructType([
    T.StructField("vendor_id", T.StringType()),
    T.StructField("vendor_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("payment_terms_days", T.IntegerType()),
    T.StructField("is_discounting_eligible", T.BooleanType()),
    T.StructField("platform", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

INVOICES = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("vendor_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("paid_date", T.DateType()),
    T.StructField("amount_usd", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("invoice_type", T.StringType()),
])

INVOICE_COLUMNS = tuple(f.name for f in INVOICES.fields)

# The feed carries the ten invoice columns as received text.
INVOICE_FEED = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
] + [T.StructField(name, T.StringType()) for name in INVOICE_COLUMNS])

APPROVAL_LOG = T.StructType([
    T.StructField("process_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("submitted_date", T.DateType()),
    T.StructField("approved_date", T.DateType()),
    T.StructField("days_to_approve", T.IntegerType()),
    T.StructField("slo_target_days", T.IntegerType()),
    T.StructField("approver_type", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

# The invoices each approval process covers.
APPROVAL_INVOICES = T.StructType([
    T.StructField("process_id", T.StringType()),
    T.StructField("invoice_id", T.StringType()),
])

SOURCE_SCHEMAS = {
    "vendor_master": VENDOR_MASTER,
    "invoices": INVOICES,
    "invoice_feed": INVOICE_FEED,
    "approval_log": APPROVAL_LOG,
    "approval_invoices": APPROVAL_INVOICES,
}

# Star schema targets.
DIM_VENDOR_COLUMNS = (
    "vendor_id", "vendor_name", "category", "region",
    "payment_terms_days", "is_discounting_eligible", "platform",
)
FACT_SLO_COLUMNS = (
    "process_id", "region", "platform", "submitted_date", "approved_date",
    "days_to_approve", "slo_target_days", "slo_met", "approver_type",
)
DIM_DATE = T.StructType([
    T.StructField("date_key", T.DateType(), False),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("week_of_year", T.IntegerType()),
    T.StructField("is_month_end", T.BooleanType()),
])

