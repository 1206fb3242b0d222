"""Joins that split hot keys across tasks.

Any key (a vendor, an invoice id) may hold a large share of all rows. A
shuffle join sends every row of a key to one task, so such a key becomes one
straggling task. ``salted_join`` counts the rows per key once, then spreads
the rows of hot keys over several salts; the other side's rows for those keys
are copied to each of the key's salts.

With P partitions, a key is hot when it holds more than 1 / (2P) of the rows,
so there are fewer than 2P hot keys, which is why that small table is
broadcast. A key gets salts in proportion to its share, fewer than 3P over all
hot keys, so the copies never grow with the data or with P squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Non-NULL keys holding more than 1 / (2P) of the non-NULL rows, with ``salts``, the tasks each needs.

    The total comes from the counts per key, so ``df`` is read once.
    """
    p = partitions or _partitions(df)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    return (counts.where(F.col("__n") * (2 * p) > total)
            .select(key, F.ceil(F.col("__n") * p / total).cast("int").alias("salts")))


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                partitions: int | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, spreading the rows of hot keys over several tasks.

    ``how`` is one of inner, left, left_semi or left_anti, with ``big`` on the
    left. The result equals ``big.join(small, key, how)``. A big row's salt
    comes from its values and its partition, so a recomputed task assigns the
    same salts and repeated rows spread too. Rows with a NULL key match
    nothing and are spread over all tasks.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    p = partitions or _partitions(big)
    hot = F.broadcast(hot_keys(big, key, p).withColumnRenamed("salts", "__salts"))
    spread = F.when(F.col(key).isNull(), F.lit(p)).otherwise(F.coalesce("__salts", F.lit(1)))
    row = F.xxhash64(*[F.col(c) for c in big.columns], F.spark_partition_id())
    big_salted = big.join(hot, key, "left").withColumn("__salt", F.pmod(row, spread).cast("int")).drop("__salts")
    small_salted = (small.join(hot, key, "left")
                    .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.coalesce("__salts", F.lit(1)) - 1)))
                    .drop("__salts"))
    return big_salted.join(small_salted, [key, "__salt"], how).drop("__salt")
