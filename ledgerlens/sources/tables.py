"""Read the source tables with their declared schemas.

A source lives in ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files). Reading with a declared schema means no inference pass, a
stable column order, and pruning: Spark reads only the columns a job uses.

A declared column that the delivered file lacks is handled in one of two
ways. If the table declares a default for it, the default is supplied
(an explicit NULL in a present column stays NULL). Otherwise it reads as
NULL, as Parquet schema evolution does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S


def source_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, tables_dir: str, name: str,
                defaults: dict | None = None) -> DataFrame:
    """Read one source table with its declared schema.

    ``defaults`` maps a column to the value supplied when the delivered file
    has no such column at all. Finding out which columns exist reads only
    the file footers.
    """
    declared: T.StructType = S.SOURCE_SCHEMAS[name]
    path = source_path(tables_dir, name)
    if not defaults:
        return spark.read.schema(declared).parquet(path)
    present = set(spark.read.parquet(path).columns)
    kept = T.StructType([f for f in declared.fields
                         if f.name in present or f.name not in defaults])
    df = spark.read.schema(kept).parquet(path)
    columns = []
    for field in declared.fields:
        if field.name in kept.fieldNames():
            columns.append(F.col(field.name))
        else:
            columns.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def read_vendor_master(spark: SparkSession, tables_dir: str,
                       with_defaults: bool = False) -> DataFrame:
    return read_source(spark, tables_dir, "vendor_master",
                       S.VENDOR_DEFAULTS if with_defaults else None)


def read_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "invoices")


def read_invoice_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "invoice_feed")


def read_approval_log(spark: SparkSession, tables_dir: str,
                      with_defaults: bool = False) -> DataFrame:
    return read_source(spark, tables_dir, "approval_log",
                       S.APPROVAL_DEFAULTS if with_defaults else None)


def read_approval_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "approval_invoices")


def _status(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where)


def source_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Tells a replaced single file from the one before; a folder that only gains files has one version."""
    status = _status(spark, source_path(tables_dir, name))
    return name if status.isDirectory() else f"{name}:{status.getLen()}:{status.getModificationTime()}"


def stream_source(spark: SparkSession, tables_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a source as a stream of new files with its declared schema.

    The source may be a single file or a folder that keeps receiving part
    files. A single file is given as a pattern that matches only itself,
    because a stream takes a plain path for a folder.
    """
    declared: T.StructType = S.SOURCE_SCHEMAS[name]
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = source_path(tables_dir, name)
    return reader.parquet(base if _status(spark, base).isDirectory() else f"{base[:-1]}[{base[-1]}]")
