"""Session settings and shared working folders.

Jobs never create their own session; callers pass one in. ``build_session``
is a convenience for command-line runs and tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins
# and coalesces or splits shuffle partitions from runtime statistics, and
# dates and timestamps are interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir``. On a local master without that
    setting a fresh folder is made so that tests run; on a cluster the
    setting is required, because a machine-local folder would not be seen
    by other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="ledgerlens-")
    return _LOCAL_FALLBACK[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "rdd-checkpoints"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for a job run over given inputs.

    The same job over the same inputs always maps to the same folder, so a
    rerun after a stop replaces its earlier output (or a stream resumes from
    its checkpoint) instead of adding to it. The library version is part of
    the key, so a new release never resumes state written by an older one.
    """
    from ledgerlens import __version__
    digest = hashlib.sha1("\x1f".join((__version__, *inputs)).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/ledgerlens/{job}/{digest}"
