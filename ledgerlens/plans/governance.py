"""Checks of the raw source tables against the declared load rules.

These jobs report problems in the delivered data instead of loading it:
repeated and missing keys, orphans, codes outside their lists, over-long
text, contradictory invoice fields and approval durations that disagree
with their dates. Every comparison is exact (case and spaces matter) and
repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators.quality import (
    check_foreign_key,
    domain_violation_counts,
    key_counts,
    outside_domain,
    overlong_counts,
)
from ledgerlens.functions import month_start, too_long, utc_date
from ledgerlens.operators.skew import salted_join
from ledgerlens.operators.versions import previous_values


def vendors_without_name(vendors: DataFrame) -> DataFrame:
    """Vendor master records whose required name is NULL (blank is not missing)."""
    return vendors.where(F.col("vendor_name").isNull()).select("vendor_id", "updated_at")


def _distinct_row_counts(df: DataFrame, key: str, extra_aggs=()) -> DataFrame:
    """Per key: rows holding it and the number of different rows among them.

    Two aggregations: first over whole rows (NULL equal to NULL), which
    collapses exact repeats map-side, then over the key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy(key).agg(
        F.sum("__n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *extra_aggs,
    )


def duplicate_invoice_keys(invoices: DataFrame) -> DataFrame:
    """Invoice ids held by two or more rows, plus the NULL id if present."""
    out = _distinct_row_counts(invoices.select(*S.INVOICE_COLUMNS), "invoice_id")
    return out.where((F.col("copies") >= 2) | F.col("invoice_id").isNull())


def duplicate_vendor_keys(vendors: DataFrame) -> DataFrame:
    """Vendor ids held by two or more records, plus the NULL id, with update span."""
    out = _distinct_row_counts(
        vendors.select(*S.VENDOR_MASTER.fieldNames()), "vendor_id",
        [F.min("updated_at").alias("first_updated_at"),
         F.max("updated_at").alias("last_updated_at")])
    return (out.where((F.col("copies") >= 2) | F.col("vendor_id").isNull())
            .select("vendor_id", "copies", "distinct_rows", "first_updated_at", "last_updated_at"))


def duplicate_process_keys(approvals: DataFrame) -> DataFrame:
    """Process ids logged two or more times: exact repeats versus conflicts."""
    out = _distinct_row_counts(
        approvals.select(*S.APPROVAL_LOG.fieldNames()), "process_id",
        [F.count_distinct("days_to_approve").alias("distinct_durations")])
    return out.where(F.col("process_id").isNotNull() & (F.col("copies") >= 2))


def orphan_invoices(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Invoices naming a vendor id absent from the vendor master (NULL passes)."""
    return (check_foreign_key(invoices, "vendor_id", vendors, "vendor_id")
            .select("invoice_id", "vendor_id", "status", "amount_usd"))


def domain_violations(vendors: DataFrame, invoices: DataFrame,
                      approvals: DataFrame) -> DataFrame:
    """Values outside the allowed lists, counted per table, column and value."""
    return (domain_violation_counts(vendors, "vendor_master", S.VENDOR_DOMAINS)
            .unionByName(domain_violation_counts(invoices, "invoices", S.INVOICE_DOMAINS))
            .unionByName(domain_violation_counts(approvals, "approval_log", S.APPROVAL_DOMAINS)))


def overlong_values(vendors: DataFrame, invoices: DataFrame,
                    approvals: DataFrame) -> DataFrame:
    """Text values over their declared length, per table and column."""
    return (overlong_counts(vendors, "vendor_master", S.VENDOR_LIMITS)
            .unionByName(overlong_counts(invoices, "invoices", S.INVOICE_LIMITS))
            .unionByName(overlong_counts(approvals, "approval_log", S.APPROVAL_LIMITS)))


def _rule_counts(df: DataFrame, table: str, key: str, not_null: list[str],
                 domains: dict, limits: dict, extra: list) -> DataFrame:
    """Violation counts of one table's rules as rows, from one aggregate.

    Row-level rules are conditional counts in a single scan; ``extra`` rules
    (repeated keys, orphans) are scalar subqueries attached to that one row.
    """
    rules = [("null_key", key, F.count_if(F.col(key).isNull()))]
    rules += [("not_null", c, F.count_if(F.col(c).isNull())) for c in not_null]
    rules += [("domain", c, F.count_if(outside_domain(c, allowed)))
              for c, allowed in domains.items()]
    rules += [("length", c, F.count_if(too_long(c, limit))) for c, limit in limits.items()]
    one = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 *[agg.alias(f"r{i}") for i, (_, _, agg) in enumerate(rules)])
    counts = [(rule, col, F.col(f"r{i}")) for i, (rule, col, _) in enumerate(rules)]
    counts += [(rule, col, counted.scalar()) for rule, col, counted in extra]
    rows = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                 value.cast("long").alias("violating_rows"))
        for rule, col, value in counts
    ])).alias("x")
    return one.select(F.lit(table).alias("table_name"), rows, "total_rows").select(
        "table_name", "x.rule", "x.column_name", "x.violating_rows", "total_rows")


def _repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL key occurs more than once (every copy)."""
    counts = key_counts(df.where(F.col(key).isNotNull()), key)
    return counts.where(F.col("copies") > 1).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("violating_rows"))


def _orphan_rows(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Invoice rows with an unknown vendor id, counted per id before the anti-join."""
    per_id = key_counts(invoices.where(F.col("vendor_id").isNotNull()), "vendor_id")
    # One row per vendor id on both sides, so no key is hot and a plain anti-join suffices.
    known = vendors.select("vendor_id").where(F.col("vendor_id").isNotNull()).distinct()
    orphans = per_id.join(known, "vendor_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long")
                       .alias("violating_rows"))


def data_quality_scorecard(vendors: DataFrame, invoices: DataFrame,
                           approvals: DataFrame) -> DataFrame:
    """Violated load rules per source table, with the table's row count."""
    parts = [
        ("vendor_master", vendors, "vendor_id", ["vendor_name"], S.VENDOR_DOMAINS,
         S.VENDOR_LIMITS, []),
        ("invoices", invoices, "invoice_id", [], S.INVOICE_DOMAINS, S.INVOICE_LIMITS,
         [("orphan", "vendor_id", _orphan_rows(invoices, vendors))]),
        ("approval_log", approvals, "process_id", [], S.APPROVAL_DOMAINS, S.APPROVAL_LIMITS, []),
    ]
    out = None
    for table, df, key, not_null, domains, limits, extra in parts:
        extra = [("repeated_key", key, _repeated_key_rows(df, key)), *extra]
        rows = _rule_counts(df, table, key, not_null, domains, limits, extra)
        out = rows if out is None else out.unionByName(rows)
    return out.where(F.col("violating_rows") > 0)


CONSISTENCY_FLAGS = (
    "paid_without_date",
    "date_without_paid",
    "paid_before_invoice",
    "due_before_invoice",
    "non_positive_amount",
)


def invoice_consistency_flags(invoices: DataFrame) -> DataFrame:
    """Invoices whose status, dates and amount contradict each other."""
    status = F.col("status")
    paid = F.coalesce(status == "Paid", F.lit(False))
    conds = {
        "paid_without_date": paid & F.col("paid_date").isNull(),
        "date_without_paid": F.col("paid_date").isNotNull() & ~paid,
        "paid_before_invoice": F.col("paid_date") < F.col("invoice_date"),
        "due_before_invoice": F.col("due_date") < F.col("invoice_date"),
        "non_positive_amount": F.col("amount_usd") <= 0,
    }
    flags = F.array_compact(F.array(*[F.when(conds[name], F.lit(name))
                                      for name in CONSISTENCY_FLAGS]))
    return (invoices.select("invoice_id", "vendor_id", "status", flags.alias("flags"))
            .where(F.size("flags") > 0))


def unique_vendor_rows(vendors: DataFrame, cols: list[str]) -> DataFrame:
    """Vendor master rows whose vendor id is held by exactly one row.

    Repeated ids are ambiguous, so they are left out entirely.
    """
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.max(c).alias(c) for c in cols]
    return (vendors.where(F.col("vendor_id").isNotNull())
            .groupBy("vendor_id").agg(*aggs)
            .where(F.col("__n") == 1).drop("__n"))


def invoice_vendor_mismatch(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Invoices whose region or platform differs from their (unique) vendor's."""
    v = unique_vendor_rows(vendors, ["region", "platform"]).select(
        "vendor_id", F.col("region").alias("vendor_region"),
        F.col("platform").alias("vendor_platform"))
    joined = salted_join(invoices.select(
        "invoice_id", "vendor_id", F.col("region").alias("invoice_region"),
        F.col("platform").alias("invoice_platform")), v, "vendor_id")
    region = F.coalesce(F.col("invoice_region") != F.col("vendor_region"), F.lit(False))
    platform = F.coalesce(F.col("invoice_platform") != F.col("vendor_platform"), F.lit(False))
    return (joined.select("invoice_id", "vendor_id", "invoice_region", "vendor_region",
                          "invoice_platform", "vendor_platform",
                          region.alias("region_differs"), platform.alias("platform_differs"))
            .where(F.col("region_differs") | F.col("platform_differs")))


def approval_duration_mismatch(approvals: DataFrame) -> DataFrame:
    """Approval events whose stored duration is negative or disagrees with the dates."""
    diff = F.datediff("approved_date", "submitted_date")
    days = F.col("days_to_approve")
    cond = (days < 0) | (days.isNotNull() & diff.isNotNull() & (diff != days))
    return (approvals.where(F.coalesce(cond, F.lit(False)))
            .select("process_id", "days_to_approve", diff.cast("int").alias("date_difference")))


def vendor_master_latest(vendors: DataFrame) -> DataFrame:
    """Per vendor id its most recently updated record, values as delivered.

    ``max_by`` is a partial aggregate, so a vendor with many versions costs
    one value per partition in the shuffle.
    """
    cols = S.VENDOR_MASTER.fieldNames()
    rest = [c for c in cols if c != "vendor_id"]
    # Records updated at the same instant are told apart by their values.
    order = F.struct("updated_at", *[c for c in rest if c != "updated_at"])
    latest = F.max_by(F.struct(*rest), order)
    return (vendors.where(F.col("vendor_id").isNotNull())
            .groupBy("vendor_id").agg(latest.alias("r"))
            .select("vendor_id", *[F.col(f"r.{c}").alias(c) for c in rest]))


TRACKED_VENDOR_COLUMNS = ("vendor_name", "category", "region", "payment_terms_days",
                          "is_discounting_eligible", "platform")


def vendor_master_changes(vendors: DataFrame) -> DataFrame:
    """Per vendor id, each record that changes an attribute of the one before it.

    Records are ordered by update time (ties by their values, NULL first);
    ``changed_columns`` lists the attributes that differ from the previous
    record (NULL and a value differ). The first record of an id gives no row.
    Each id's history is cut by update month, so an id with a huge number of
    versions is not ordered in one task.
    """
    cols = list(TRACKED_VENDOR_COLUMNS)
    order = ["updated_at", *cols]
    prev = previous_values(vendors.select("vendor_id", "updated_at", *cols), "vendor_id", order,
                           cols, month_start(utc_date("updated_at")))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in cols]))
    return (prev.where(~F.col("is_first"))
            .select("vendor_id", "updated_at", changed.alias("changed_columns"),
                    "prev_payment_terms_days", "payment_terms_days",
                    "prev_region", "region",
                    "prev_is_discounting_eligible", "is_discounting_eligible")
            .where(F.size("changed_columns") > 0))


def normalized_name(col: str = "vendor_name") -> F.Column:
    """A vendor name folded for matching: lower case, outer spaces trimmed, inner runs of
    white space collapsed to one space."""
    return F.trim(F.regexp_replace(F.lower(F.col(col)), r"\s+", " "))


def lookalike_vendors(vendors: DataFrame) -> DataFrame:
    """Vendor ids whose names match another id's name after folding case and spaces.

    One row per (vendor id, folded name) of a group holding two or more
    distinct ids; ``group_id`` is the group's smallest vendor id and
    ``group_size`` its number of ids. Groups are counted with an aggregate
    and joined back, never collected into one list.
    """
    ids = (vendors.where(F.col("vendor_id").isNotNull() & F.col("vendor_name").isNotNull())
           .select("vendor_id", normalized_name().alias("normalized_name")).distinct())
    groups = (ids.groupBy("normalized_name")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("vendor_id").alias("group_id"))
              .where(F.col("group_size") >= 2))
    return salted_join(ids, groups, "normalized_name").select(
        "vendor_id", "normalized_name", "group_id", "group_size")


def vendor_name_typos(vendors: DataFrame) -> DataFrame:
    """Pairs of vendor names that one typing error turns into each other, borne by different vendor ids.

    An error inserts, removes or replaces one character, or swaps two
    neighbours; case and white space are folded first. Every name is listed whole
    and once without each of its characters, and names with a text in common meet:
    a whole name and a shortened one differ by a missing character, two shortened
    at the same place by a replaced one, and two shortened by the same character
    at neighbouring places by a swap. So only real matches are ever paired up.
    """
    named = (vendors.where(F.col("vendor_id").isNotNull() & F.col("vendor_name").isNotNull())
             .select("vendor_id", normalized_name().alias("name")).where("name != ''"))
    names = (named.distinct().groupBy("name")
             .agg(F.count(F.lit(1)).alias("vendors"), F.min("vendor_id").alias("vendor_id")))
    at = F.col("at")
    texts = (names.select("name", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at"))
             .select("name", "at", F.when(at > 0, F.substring("name", at, F.lit(1))).alias("gone"),
                     F.when(at == 0, F.col("name"))
                     .otherwise(F.concat(F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, F.length("name"))))
                     .alias("text")))
    a, b = texts.alias("a"), texts.alias("b")
    one_error = ((F.col("a.at") == F.col("b.at")) | (F.least("a.at", "b.at") == 0)
                 | ((F.abs(F.col("a.at") - F.col("b.at")) == 1) & (F.col("a.gone") == F.col("b.gone"))))
    pairs = (a.join(b, (F.col("a.text") == F.col("b.text")) & (F.col("a.name") < F.col("b.name")) & one_error)
             .select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")).distinct())
    side = lambda s: names.select(F.col("name").alias(f"name_{s}"), F.col("vendors").alias(f"vendors_{s}"),
                                  F.col("vendor_id").alias(f"vendor_id_{s}"))
    return (pairs.join(side("a"), "name_a").join(side("b"), "name_b")
            .where("vendors_a > 1 or vendors_b > 1 or vendor_id_a != vendor_id_b")
            .select("name_a", "name_b", "vendors_a", "vendors_b", "vendor_id_a", "vendor_id_b"))
