"""Invoice reports kept current by the changes that the invoice feed brings.

The snapshot is added up once. From then on each micro-batch takes what its
invoices counted for out of the totals and puts their new versions in, so its
cost follows the batch and not the invoices received so far.

- The latest record of every invoice is kept. A newer record gives two changes:
  the known one with sign -1 and the new one with sign +1.
- Only an accepted record counts. While an invoice has none, the snapshot's
  rows of that id count. Both are looked up in tables cut by a hash of the id,
  of which a batch reads only the parts that it touches.
- Totals are kept per vendor, month, platform, and quarter and region. Those of
  open invoices are also kept per due date, so the reports can be drawn up as of
  any date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions import as_of_date, is_open, month_start, quarter_start
from ledgerlens.operators.analytics import bucketed_sum
from ledgerlens.operators.ranking import computed_once
from ledgerlens.operators.skew import salted_join
from ledgerlens.operators.versions import latest_per_key
from ledgerlens.plans import loads as L
from ledgerlens.plans import reports as R
from ledgerlens.session import job_dir
from ledgerlens.sources import read_invoices, read_vendor_master, source_version, stream_source
from ledgerlens.streaming.common import committed, read_batches, run_available

RECORD = [f.name for f in S.INVOICE_FEED.fields if f.name != "source_file"]
RECORDS = T.StructType([S.INVOICE_FEED[c] for c in RECORD])

VERSION = ("received_at", "record_id")
GROUPS = ["vendor_id", "month", "platform", "quarter", "region", "owed_due"]
LEVELS = {"vendor": ["vendor_id", "owed_due"], "month": ["month"], "platform": ["platform", "owed_due"],
          "quarter": ["quarter", "region"]}
COUNTS = ["invoices", "open", "pending", "disputed", "rejected", "paid", "paid_ids", "dated", "early"]
SUMS = {"amount": S.MONEY_SUM, "open_amount": S.MONEY_SUM, "paid_amount": S.MONEY_SUM, "days": "bigint"}
TOTALS = ", ".join(["level string", "vendor_id string", "month date", "platform string", "quarter date", "region string",
                    "owed_due date", *[f"{c} bigint" for c in COUNTS],
                    *[f"{c} {kind if isinstance(kind, str) else kind.simpleString()}, {c}_n bigint"
                      for c, kind in SUMS.items()]])


# Changes of single invoices.

def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("invoice_id"), F.lit(buckets)).cast("int")


def record_changes(newest: DataFrame, known: DataFrame) -> DataFrame:
    """Signed records: per invoice with a newer record than the known one, the known one out and the newer one in.

    An invoice without a known record gives an empty one, so that ``key`` still
    tells which snapshot rows the newer record stands for.
    """
    record = F.struct(*RECORD)
    both = (newest.select("invoice_id", record.alias("new"))
            .join(known.select("invoice_id", record.alias("old")), "invoice_id", "left"))
    version = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in VERSION])
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("r")),
                    F.struct(F.lit(-1).alias("sign"), F.col("old").alias("r")))
    return (both.where(F.col("old").isNull() | (version("new") > version("old")))
            .select(F.col("invoice_id").alias("key"), F.inline(sides)).select("key", "sign", "r.*"))


def checked_changes(changes: DataFrame, vendor_ids: DataFrame) -> DataFrame:
    """Signed records converted to invoice types, with the reasons for which each is rejected."""
    return L.invoice_fact_checks(changes, vendor_ids, keep=["record_id", "key", "sign"])


def invoice_changes(checked: DataFrame, snapshot: DataFrame, buckets: int) -> DataFrame:
    """Signed invoice rows: accepted records, and snapshot rows where an id has no accepted record before or after."""
    accepted = F.size("reasons") == 0
    fallback = (checked.where(~accepted).groupBy(F.col("key").alias("invoice_id")).agg(F.sum("sign").alias("sign"))
                .where("sign != 0").withColumn("bucket", _bucket(buckets)))
    touched = [r["bucket"] for r in fallback.select("bucket").distinct().collect()]
    rows = salted_join(snapshot.where(F.col("bucket").isin(touched)).drop("bucket"), fallback.drop("bucket"), "invoice_id")
    columns = [*S.INVOICE_COLUMNS, F.col("sign").cast("int").alias("sign")]
    return checked.where(accepted).select(*columns).unionByName(rows.select(*columns))


# Totals.

def signed_totals(invoices: DataFrame) -> DataFrame:
    """Counts and sums of invoice rows at every level, each row times its ``sign``.

    A sum comes with the number of values in it (``_n``), since a sum over
    missing values only is itself missing.
    """
    status, paid = F.col("status"), F.col("status") == "Paid"
    dated = paid & F.col("paid_date").isNotNull()
    of = {"invoices": F.lit(True), "open": is_open("status"), "pending": status == "Pending",
          "disputed": status == "Disputed", "rejected": status == "Rejected", "paid": paid,
          "paid_ids": paid & F.col("invoice_id").isNotNull(), "dated": dated,
          "early": dated & (F.col("paid_date") < F.col("due_date"))}
    amount = F.col("amount_usd")
    values = {"amount": amount, "open_amount": F.when(is_open("status"), amount), "paid_amount": F.when(paid, amount),
              "days": F.when(dated, F.datediff("paid_date", "invoice_date"))}
    sign = F.col("sign")
    rows = invoices.select(
        "vendor_id", month_start("invoice_date").alias("month"), "platform", quarter_start("invoice_date").alias("quarter"),
        "region", F.when(is_open("status"), F.col("due_date")).alias("owed_due"), "sign",
        *[of[c].alias(c) for c in COUNTS], *[values[c].alias(c) for c in SUMS])
    # grouping_id has a bit for every column that a level leaves out, the first column's the highest.
    left_out = {name: sum(1 << i for i, c in enumerate(reversed(GROUPS)) if c not in keys)
                for name, keys in LEVELS.items()}
    level = F.coalesce(*[F.when(F.col("left_out") == code, name) for name, code in left_out.items()])
    signed = [F.sum(F.when(F.col(c), sign).otherwise(0)).alias(c) for c in COUNTS]
    for c, kind in SUMS.items():
        signed += [F.coalesce(F.sum(F.col(c) * sign), F.lit(0)).cast(kind).alias(c),
                   F.sum(F.when(F.col(c).isNotNull(), sign).otherwise(0)).alias(f"{c}_n")]
    return (rows.groupingSets([[F.col(c) for c in keys] for keys in LEVELS.values()], *GROUPS)
            .agg(F.grouping_id().alias("left_out"), *signed).select(level.alias("level"), *GROUPS, *_stored()))


def _stored() -> list[str]:
    return [*COUNTS, *[name for c in SUMS for name in (c, f"{c}_n")]]


def add_up(totals: DataFrame) -> DataFrame:
    """One row per group from any number of partial totals; groups without invoices left are gone."""
    return (totals.groupBy("level", *GROUPS).agg(*[F.sum(c).alias(c) for c in _stored()]).where("invoices > 0")
            .select("level", *GROUPS, *[F.col(c).cast(SUMS.get(c, "bigint")).alias(c) for c in _stored()]))


# Stored tables: full contents now and then, and what each batch adds.

def _stored_before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int, full_every: int) -> DataFrame:
    """The newest full contents and all that batches added since, as before a batch."""
    newest = (batch_id // full_every) * full_every - 1
    rows = spark.read.schema(schema).parquet(f"{path}/full/batch_id={newest}")
    added = read_batches(spark, f"{path}/added", T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]),
                         batch_id)
    if added is not None:
        rows = rows.unionByName(added.where(F.col("batch_id") > newest).drop("batch_id"))
    return rows


def _write(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's folder, cut by ``bucket`` where the table has it."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy("bucket") if "bucket" in rows.columns else writer).parquet(f"{path}/batch_id={batch_id}")


# Reports.

def reports_from_totals(totals: DataFrame, vendors: DataFrame, as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """The six invoice reports, as the batch reports give them, from totals with one row per group."""
    at = lambda level: totals.where(F.col("level") == level)
    value = lambda c: F.when(F.col(f"{c}_n") > 0, F.col(c))
    summed = lambda c: F.when(F.sum(f"{c}_n") > 0, F.sum(c))
    today = as_of_date(as_of)

    aging = bucketed_sum(at("vendor").where("open > 0"), ["vendor_id"], value("open_amount"),
                         F.datediff(today, F.col("owed_due")), R.AGING_BUCKETS,
                         [F.sum("open").alias("invoice_count"), summed("open_amount").alias("total_exposure_usd")])
    months = at("month").select("month", F.col("invoices").alias("invoice_count"), value("amount").alias("total_amount"))
    spend = (at("vendor").where("paid > 0 and vendor_id is not null").groupBy("vendor_id")
             .agg(F.sum("paid_ids").alias("_count"), summed("paid_amount").alias("_spend")))
    platforms = at("platform").groupBy("platform").agg(
        F.sum("invoices").alias("total_invoices"), F.sum("disputed").alias("disputed_count"),
        F.sum("rejected").alias("rejected_count"),
        F.sum(F.when(F.col("owed_due") < today, F.col("pending")).otherwise(0)).alias("overdue_count"))
    quarters = at("quarter").where("paid > 0").select("quarter", "region", value("paid_amount").alias("quarterly_spend"))
    payments = (at("vendor").where("dated > 0").groupBy("vendor_id")
                .agg(F.sum("dated").alias("_n"), summed("days").alias("_days_sum"), F.sum("days_n").alias("_days_n"),
                     F.sum("early").alias("_early")))
    return {"invoice_aging": aging, "monthly_volume_bridge": R.volume_bridge(months),
            "vendor_spend_concentration": R.spend_concentration(R.group_spend(spend, vendors)),
            "platform_exception_rate": R.with_exception_rate(platforms),
            "cumulative_spend": R.accumulated_spend(quarters),
            "payment_behaviour": R.segment_behaviour(payments, vendors)}


REPORT_KEYS = {"invoice_aging": ["vendor_id"], "monthly_volume_bridge": ["month"],
               "vendor_spend_concentration": R.VENDOR_GROUP, "platform_exception_rate": ["platform"],
               "cumulative_spend": ["quarter", "region"], "payment_behaviour": R.SEGMENT}


def as_measures(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports in one table: a row per report, report row and measure."""
    tables = []
    for name, report in reports.items():
        keys = REPORT_KEYS[name]
        measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(35,2)").alias("value"))
                             for c in report.columns if c not in keys])
        tables.append(report.select(F.lit(name).alias("report"),
                                    F.array(*[F.col(c).cast("string") for c in keys]).alias("group_values"),
                                    F.inline(measures)))
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def refresh_reports_from_feed(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                              out_dir: str | None = None, max_files_per_trigger: int | None = None,
                              buckets: int = 16, full_every: int = 20) -> DataFrame:
    """Bring the six invoice reports up to date with the feed records that arrived since the last run.

    Under ``out_dir``: ``snapshot``, the invoice rows by hash of their id, and
    ``vendors``, both as they were at the first run; ``records``, the latest
    record of every invoice; ``totals``. The last two are written in full every
    ``full_every`` batches, and between those only what a batch adds, so a run
    reads few changes however long the feed goes on. A batch replayed after a
    stop rewrites only its own folders. A replaced snapshot or vendor master
    starts a new store. Size ``buckets`` so that one is a small share of the
    snapshot, and keep it and ``full_every`` for the life of a store.
    """
    out = out_dir or job_dir(spark, "refresh_reports_from_feed", tables_dir, f"{buckets}:{full_every}",
                             *[source_version(spark, tables_dir, t) for t in ("invoices", "vendor_master", "invoice_feed")])
    snapshot, records, totals = f"{out}/snapshot", f"{out}/records", f"{out}/totals"
    by_bucket = lambda fields: T.StructType([*fields, T.StructField("bucket", T.IntegerType())])
    totals_schema = T.StructType.fromDDL(TOTALS)
    if not committed(spark, f"{totals}/full/batch_id=-1"):
        invoices = read_invoices(spark, tables_dir)
        _write(invoices.where("invoice_id is not null").withColumn("bucket", _bucket(buckets)).hint("rebalance", "bucket"),
               snapshot, 0)
        vendors = read_vendor_master(spark, tables_dir)
        vendors.write.mode("overwrite").parquet(f"{out}/vendors")
        L.vendor_dimension(vendors)[0].select("vendor_id").write.mode("overwrite").parquet(f"{out}/vendor_ids")
        _write(spark.createDataFrame([], by_bucket(RECORDS.fields)), f"{records}/full", -1)
        _write(signed_totals(invoices.withColumn("sign", F.lit(1))), f"{totals}/full", -1)

    latest = lambda rows: latest_per_key(rows, ["invoice_id"], [F.col(c) for c in VERSION])

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def stored(rows: DataFrame, path: str) -> DataFrame:
            _write(rows, path, batch_id)
            return session.read.schema(rows.schema).parquet(f"{path}/batch_id={batch_id}")

        newest = stored(latest(batch.where("invoice_id is not null").select(*RECORD))
                        .withColumn("bucket", _bucket(buckets)), f"{records}/added")
        touched = [r["bucket"] for r in newest.select("bucket").distinct().collect()]
        known = _stored_before(session, records, by_bucket(RECORDS.fields), batch_id, full_every)
        changes = stored(record_changes(newest, latest(known.where(F.col("bucket").isin(touched)))), f"{out}/record_changes")
        ids = session.read.schema("vendor_id string").parquet(f"{out}/vendor_ids")
        checked = stored(checked_changes(changes, ids), f"{out}/checked")
        rows = session.read.schema(by_bucket(S.INVOICES.fields)).parquet(f"{snapshot}/batch_id=0")
        added = stored(signed_totals(invoice_changes(checked, rows, buckets)), f"{totals}/added")
        if (batch_id + 1) % full_every == 0:
            before = _stored_before(session, totals, totals_schema, batch_id, full_every)
            _write(latest(known.unionByName(newest)), f"{records}/full", batch_id)
            _write(add_up(before.unionByName(added)), f"{totals}/full", batch_id)

    query = (stream_source(spark, tables_dir, "invoice_feed", max_files_per_trigger).writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    run_available(query)
    done = read_batches(spark, f"{totals}/added", "batch_id int")
    batches = 0 if done is None else done.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    current = computed_once(add_up(_stored_before(spark, totals, totals_schema, batches, full_every)))
    vendors = spark.read.schema(S.VENDOR_MASTER).parquet(f"{out}/vendors")
    return as_measures(reports_from_totals(current, vendors, as_of))
