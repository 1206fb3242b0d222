"""Streaming jobs over the approval log: live SLO compliance and breach alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import meets_slo, month_start, round_half_up
from ledgerlens.session import job_dir
from ledgerlens.sources import source_version, stream_source
from ledgerlens.streaming.common import path_exists, read_batches, run_available, write_batch

ALERT_COLUMNS = ("process_id", "region", "platform", "approver_type", "days_to_approve",
                 "slo_target_days", "logged_at")


def slo_compliance_state(events: DataFrame) -> DataFrame:
    """Running counts per region and submission month, kept in the state store.

    No watermark: a late event still updates its month, and the state holds
    one row per region and month, so it stays small however long it runs.
    """
    days = F.col("days_to_approve")
    return (events.groupBy("region", month_start("submitted_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_processes"),
                 F.count_if(meets_slo()).alias("slo_met_count"),
                 F.sum(days.cast("long")).alias("days_sum"),
                 F.count(days).alias("days_n")))


def finish_slo_compliance(state: DataFrame) -> DataFrame:
    """The report columns from the running counts."""
    return state.select(
        "region", "month", "total_processes", "slo_met_count",
        round_half_up(F.lit(100.0) * F.col("slo_met_count") / F.col("total_processes"), 1)
        .alias("slo_compliance_pct"),
        round_half_up(F.try_divide(F.col("days_sum").cast("double"), F.col("days_n")), 1)
        .alias("avg_days_to_approve"))


def stream_slo_compliance(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monthly SLO compliance report current as approval events stream in.

    Each micro-batch writes the complete (small) aggregate to its own batch
    folder; the report is the newest committed one. Progress and state live
    in the checkpoint, so a restart resumes without loss or double counting.
    """
    out = out_dir or job_dir(spark, "stream_slo_compliance", tables_dir, source_version(spark, tables_dir, "approval_log"))
    snapshots = f"{out}/snapshots"
    events = stream_source(spark, tables_dir, "approval_log", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, snapshots, batch_id)

    query = (slo_compliance_state(events).writeStream.outputMode("complete")
             .foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    return finish_slo_compliance(latest_snapshot(spark, snapshots))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    batches = read_batches(spark, folder)
    if batches is None:
        schema = ("region string, month date, total_processes bigint, slo_met_count bigint, "
                  "days_sum bigint, days_n bigint")
        return spark.createDataFrame([], schema)
    newest = batches.agg(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == newest).drop("batch_id")


TIE_BREAK = ("days_to_approve", "slo_target_days", "region", "platform", "approver_type")


def first_event_state(events: DataFrame) -> DataFrame:
    """The earliest event so far of each process id, kept in the state store."""
    rest = [c for c in ALERT_COLUMNS if c != "process_id"]
    order = F.struct("logged_at", *TIE_BREAK)
    return (events.where(F.col("process_id").isNotNull()).groupBy("process_id")
            .agg(F.min_by(F.struct(*rest), order).alias("r"))
            .select("process_id", *[F.col(f"r.{c}").alias(c) for c in rest]))


def stream_breach_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append one alert per process whose earliest logged event breaches its SLO; return the alert table.

    Each micro-batch logs the earliest event of every process it touched, and
    the newest entry of a process decides. Once all waiting files are read, the
    processes found in breach that have no alert yet are appended to ``alerts``.
    An alert is never changed or repeated, also not after a stop: a replayed
    batch and an unfinished append rewrite only their own folder.
    """
    out = out_dir or job_dir(spark, "stream_breach_alerts", tables_dir,
                             source_version(spark, tables_dir, "approval_log"))
    first_events = f"{out}/first_events"
    events = stream_source(spark, tables_dir, "approval_log", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ALERT_COLUMNS), first_events, batch_id)

    query = (first_event_state(events).writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    if not path_exists(spark, first_events):
        return spark.createDataFrame([], events.select(*ALERT_COLUMNS).schema)
    newest = (read_batches(spark, first_events).groupBy("process_id")
              .agg(F.max_by(F.struct(*ALERT_COLUMNS), "batch_id").alias("r")))
    due = newest.select("r.*").where(~meets_slo())
    shape = events.select(*ALERT_COLUMNS).schema.add("batch_id", "integer")  # an unfinished append has no files yet
    alerts, number = read_batches(spark, f"{out}/alerts", shape), 0
    if alerts is not None:
        due = due.join(alerts, "process_id", "left_anti")
        number = alerts.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    if alerts is None or not due.isEmpty():
        write_batch(due.select(*ALERT_COLUMNS), f"{out}/alerts", number)
    return read_batches(spark, f"{out}/alerts", shape).select(*ALERT_COLUMNS)
