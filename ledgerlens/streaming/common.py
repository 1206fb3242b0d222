"""Shared plumbing of the streaming jobs: batch folders and running to the end.

Micro-batch sinks write each batch into its own ``batch_id=N`` folder. A
batch replayed after a failure rewrites only its own folder, so a restart
neither loses nor doubles rows, and readers take every committed folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=N``."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: StructType | str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All batch folders written so far (optionally only those before a batch id)."""
    if not path_exists(spark, folder):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(folder)
    if before is not None:
        df = df.where(df["batch_id"] < before)
    return df


def run_available(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed all input, then raise its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
