"""Streaming jobs over the invoice feed: ingest, daily volume, open exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions import is_open, strict_amount
from ledgerlens.operators.skew import salted_join
from ledgerlens.operators.versions import latest_per_key
from ledgerlens.plans import loads as L
from ledgerlens.session import job_dir
from ledgerlens.sources import read_vendor_master, source_version, stream_source
from ledgerlens.streaming.common import committed, path_exists, read_batches, run_available, write_batch

VERSION = ("received_at", "record_id")


# Daily feed volume.

def stream_daily_feed_volume(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily count of feed records and distinct invoices per platform, by arrival day.

    Each micro-batch adds its own counts per (day, platform, invoice id), and
    the report adds them up. Nothing is kept between batches, so a file that
    arrives late, however late, counts like any other.
    """
    out = out_dir or job_dir(spark, "stream_daily_feed_volume", tables_dir,
                             source_version(spark, tables_dir, "invoice_feed"))
    updates = f"{out}/updates"
    feed = stream_source(spark, tables_dir, "invoice_feed", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.window("received_at", "1 day").alias("w"), "platform", "invoice_id")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .select(F.col("w.start").alias("window_start"), "platform", "invoice_id", "n"))
        write_batch(counts, updates, batch_id)

    query = (feed.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    logged = read_batches(spark, updates)
    if logged is None:
        return spark.createDataFrame(
            [], "window_start timestamp, platform string, records bigint, distinct_invoices bigint")
    per_invoice = logged.groupBy("window_start", "platform", "invoice_id").agg(F.sum("n").alias("n"))
    return (per_invoice.groupBy("window_start", "platform")
            .agg(F.sum("n").alias("records"), F.count("invoice_id").alias("distinct_invoices")))


# Open exposure.

def stream_open_exposure(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Open exposure per vendor from the latest feed version of each invoice.

    The state store keeps the latest version (received_at, then record_id)
    of every invoice; each micro-batch appends the versions it changed. The
    report resolves the newest logged version per invoice, so an invoice
    that later becomes Paid leaves its vendor's totals.
    """
    out = out_dir or job_dir(spark, "stream_open_exposure", tables_dir, source_version(spark, tables_dir, "invoice_feed"))
    updates = f"{out}/updates"
    feed = stream_source(spark, tables_dir, "invoice_feed", max_files_per_trigger)
    version = F.struct("received_at", "record_id")
    latest = (feed.where(F.col("invoice_id").isNotNull())
              .groupBy("invoice_id")
              .agg(F.max_by(F.struct("received_at", "record_id", "vendor_id", "amount_usd",
                                     "status"), version).alias("v"))
              .select("invoice_id", "v.*"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    query = (latest.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    logged = read_batches(spark, updates)
    if logged is None:
        return spark.createDataFrame([], "vendor_id string, open_invoices bigint, "
                                         "open_amount decimal(25,2)")
    current = latest_per_key(logged.drop("batch_id"), ["invoice_id"], [F.col(c) for c in VERSION])
    return (current.where(is_open("status"))
            .groupBy("vendor_id")
            .agg(F.count(F.lit(1)).alias("open_invoices"),
                 F.sum(strict_amount("amount_usd")).cast(S.MONEY_SUM).alias("open_amount")))


# Ingest into the invoice fact.

def _bucket(buckets: int):
    return F.pmod(F.xxhash64("invoice_id"), F.lit(buckets)).cast("int")


def stream_invoice_feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               buckets: int = 16) -> DataFrame:
    """Upsert the feed's accepted current versions into the invoice fact as it streams.

    Tables under ``out_dir``, both partitioned by a hash bucket of the
    invoice id: ``versions`` holds the latest received record of every
    invoice, accepted or not, so an older record arriving late never
    replaces a newer one; ``fact_invoice`` holds the same invoices converted
    and checked, with an ``accepted`` flag, so a rejected newer version
    removes the invoice from the fact. Vendors are checked when the fact is
    read, so a changed vendor master also reaches invoices that no later
    record touches. A micro-batch rewrites only the
    buckets it touches: it writes their new contents to a staging folder,
    appends its rejects to ``quarantine``, then swaps the staged buckets
    in. The next batch reuses the staging folder. A batch replayed after a stop reuses its committed staging copy, or
    recomputes it from tables it has not yet changed. ``buckets`` must stay
    the same for the life of a table; size it so one bucket is a modest
    share of the table (thousands at large scale).
    """
    out = out_dir or job_dir(spark, "stream_invoice_feed_ingest", tables_dir, source_version(spark, tables_dir, "invoice_feed"))
    versions_dir, fact_dir = f"{out}/versions", f"{out}/fact_invoice"
    stage, quarantine_dir = f"{out}/staging", f"{out}/quarantine"
    vendors_accepted, _ = L.vendor_dimension(read_vendor_master(spark, tables_dir,
                                                                with_defaults=True))
    vendor_path = f"{out}/dim_vendor"
    vendors_accepted.select("vendor_id").write.mode("overwrite").parquet(vendor_path)
    versions_schema = T.StructType(S.INVOICE_FEED.fields + [T.StructField("bucket", T.IntegerType())])
    feed = stream_source(spark, tables_dir, "invoice_feed", max_files_per_trigger)

    def rejects(checked: DataFrame) -> DataFrame:
        return (checked.where(F.size("reasons") > 0)
                .select("record_id", F.col("raw_invoice_id").alias("invoice_id"),
                        F.explode("reasons").alias("reason")))

    def is_staged(batch_id: int) -> bool:
        return all(committed(spark, f"{stage}/{name}")
                   and not spark.read.parquet(f"{stage}/{name}").where(F.col("batch_id") == batch_id).isEmpty()
                   for name in ("versions", "fact"))

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        known = spark.read.parquet(vendor_path)
        newest = (latest_per_key(batch.where(F.col("invoice_id").isNotNull()), ["invoice_id"],
                                 [F.col(c) for c in VERSION])
                  .withColumn("bucket", _bucket(buckets)).persist())
        touched = [r["bucket"] for r in newest.select("bucket").distinct().collect()]
        merged = newest
        if touched and path_exists(spark, versions_dir):
            old = (spark.read.schema(versions_schema).parquet(versions_dir)
                   .where(F.col("bucket").isin(touched)))
            merged = latest_per_key(old.select(*newest.columns).unionByName(newest),
                                    ["invoice_id"], [F.col(c) for c in VERSION])
        merged.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{stage}/versions")
        staged = spark.read.parquet(f"{stage}/versions").drop("batch_id")
        checked = L.invoice_fact_checks(staged.drop("bucket"), known).withColumn(
            "bucket", _bucket(buckets)).persist()
        batch_rejects = rejects(checked.join(newest.select("record_id"), "record_id",
                                             "left_semi"))
        unkeyed = rejects(L.invoice_fact_checks(batch.where(F.col("invoice_id").isNull()), known))
        write_batch(batch_rejects.unionByName(unkeyed), quarantine_dir, batch_id)
        valid = F.size(F.array_remove("reasons", "orphan_vendor")) == 0
        (checked.select(*S.INVOICE_COLUMNS, valid.alias("accepted"), "bucket", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").parquet(f"{stage}/fact"))
        checked.unpersist()
        newest.unpersist()

    def sink(batch: DataFrame, batch_id: int) -> None:
        if not is_staged(batch_id):
            stage_batch(batch, batch_id)
        for name, target in (("versions", versions_dir), ("fact", fact_dir)):
            (spark.read.parquet(f"{stage}/{name}").drop("batch_id").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(target))

    query = (feed.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    if not path_exists(spark, fact_dir):
        return spark.createDataFrame([], S.INVOICES)
    known = vendors_accepted.select("vendor_id", F.lit(True).alias("known"))
    return (salted_join(spark.read.parquet(fact_dir).where(F.col("accepted")), known, "vendor_id", "left")
            .where("vendor_id is null or known").select(*S.INVOICE_COLUMNS))
