"""Versioned records: the latest version per key, and each version's predecessor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` per key, all columns kept.

    ``max_by`` over a struct is a partial aggregate: each task keeps one
    candidate per key before the shuffle, so a key with many versions (or
    a third of all rows) costs no more shuffle than any other key, and no
    window has to hold a whole key group.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*order)
    best = F.max_by(F.struct(*rest), ordering)
    return df.groupBy(*keys).agg(best.alias("__v")).select(
        *keys, *[F.col(f"__v.{c}").alias(c) for c in rest]).select(*df.columns)


def previous_values(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str],
                    split: Column) -> DataFrame:
    """Add ``prev_<c>`` (the value in the key's previous row, in ``order``) and ``is_first``.

    ``order`` must order the rows of a key completely. So that a key with a
    huge number of rows is not ordered in one task, each key's rows are cut
    by ``split`` (a value that rises with ``order``, such as a month): the
    previous row is found within the split, and a split's first row takes
    the last row of the key's previous split from a small per-(key, split)
    table. Rows with a NULL key are dropped.
    """
    rows = df.where(F.col(key).isNotNull()).withColumn("__s", split)
    w = W.partitionBy(key, "__s").orderBy(*order)
    within = rows.select("*", *[F.lag(c).over(w).alias(f"__p_{c}") for c in cols],
                         (F.row_number().over(w) == 1).alias("__first_in_split"))
    last = (rows.groupBy(key, "__s")
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__last")))
    splits = W.partitionBy(key).orderBy("__s")
    carry = last.select(F.col(key).alias("__k"), F.col("__s").alias("__cs"),
                        F.lag("__last").over(splits).alias("__carry"),
                        (F.row_number().over(splits) == 1).alias("__first_split"))
    joined = within.join(carry, (F.col(key) == F.col("__k")) & F.col("__s").eqNullSafe(F.col("__cs")))
    first_in_split = F.col("__first_in_split")
    prev = [F.when(first_in_split, F.col(f"__carry.{c}")).otherwise(F.col(f"__p_{c}"))
            .alias(f"prev_{c}") for c in cols]
    return joined.select(*df.columns, *prev,
                         (first_in_split & F.col("__first_split")).alias("is_first"))
