"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Whole passes over the source (epochs) come
first; the rest of the budget is filled in the order of Efraimidis and
Spirakis: each document draws an exponential key, divided by its quality
weight, and the smallest keys win. Keys depend only on the document id and a
seed, so reruns agree.

No source is sorted in one task: keys fall into ``buckets`` ranges, per-bucket
word counts give each bucket's starting total, and documents are ordered only
within their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
ADDED = ("size", "source_size", "target", "taken", "epochs")


def clean_share(text: str = "text") -> Column:
    """A quality weight from 0.05 to 1 that falls with the density of markup-like symbols."""
    symbols = F.regexp_count(F.col(text), F.lit(r"[#*$%&|<>]"))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def targets(sources: DataFrame, weights: tuple[int, ...], percent: int, max_epochs: int) -> DataFrame:
    """Words to take from each source: shares by weight, none above ``max_epochs`` times its size.

    ``sources`` has one row per source. Sources fill up in the order of their
    limit per unit of weight; whatever a full one leaves is shared by the rest.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return (sources
            .withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
            .withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
            .withColumn("fills_at", F.col("limit") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything) * percent / 100
                        - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
            .withColumn("level", F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.coalesce(F.least("limit", F.col("weight") * F.col("level")), F.col("limit")))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, max_epochs: int = 2,
        quality: Column | None = None, seed: int = 0, buckets: int = 4_096) -> DataFrame:
    """Words taken from every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns doc_id, text_key (a hash of the text), source, size (words; null
    text: 0), source_size, target, taken and epochs. A document that crosses
    the end of its source's budget gives its first words up to the budget, so
    each source meets its target to the word. Null sources form one source;
    rows with equal keys are ordered by id, text and size.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    weight = F.greatest(clean_share() if quality is None else quality.cast("double"), F.lit(1e-9))
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) + 0.5) / (1 << 52)
    drawn = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                         F.col("source").cast("string").alias("source"),
                         F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                         (-F.log(draw) / weight).alias("key"))
             .withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * buckets)).checkpoint())
    counts = drawn.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    goals = targets(counts.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
                    weights, percent, max_epochs)
    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("before", F.coalesce(F.sum("bucket_size").over(so_far), F.lit(0)))
              .join(goals.withColumnRenamed("source", "of"), F.expr("source <=> of"))
              .select(F.col("source").alias("of"), F.col("bucket").alias("of_bucket"), "before", "source_size", "target"))
    inside = (Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "text_key", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    epochs = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0))
    rest = F.floor(F.col("target") - F.col("epochs") * F.col("source_size")) - F.col("before") - F.col("ahead")
    return (drawn.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, F.expr("source <=> of and bucket = of_bucket"))
            .withColumn("epochs", F.when(F.col("source_size") > 0, epochs).otherwise(0))
            .withColumn("taken", (F.col("epochs") * F.col("size")
                                  + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long"))
            .select("doc_id", "text_key", "source", "size", "source_size", "target", "taken", "epochs"))


def sample(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix uses, with ``taken``: words to read, going round again past the end."""
    chosen = (mix(docs, **options).where("taken > 0").dropDuplicates(["doc_id", "text_key"])
              .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("taken").alias("_taken")))
    return (docs.join(chosen, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key")))
            .withColumn("taken", F.col("_taken")).drop("_id", "_key", "_taken"))
