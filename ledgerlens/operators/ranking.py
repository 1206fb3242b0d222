"""Ranks, row numbers and running sums over a whole DataFrame, distributed.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These operators give the same results without that: rows are split into
ordered buckets by approximate quantiles of the sort value, each bucket is
ordered in its own task, and each row adds the count (or sum) of all rows in
earlier buckets. Equal sort values always land in the same bucket, so ties
are handled exactly.

The input is written to the checkpoint folder once, since the quantiles, the
counts and the result all read it. The per-bucket table has at most
``buckets + 1`` rows and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

DEFAULT_BUCKETS = 128
_ACCURACY = 10000


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, computed now and read back from the checkpoint folder by every later step."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _count_below(key: Column, bounds: Column, lo: int, hi: int) -> Column:
    """Number of ascending ``bounds`` strictly below ``key``, known to lie in [lo, hi].

    An unrolled binary search: log2(hi - lo) comparisons per row, all inside
    generated code.
    """
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(F.try_element_at(bounds, F.lit(mid)) < key,
                  _count_below(key, bounds, mid, hi)).otherwise(
        _count_below(key, bounds, lo, mid - 1))


def _tag_buckets(df: DataFrame, value: str, descending: bool, buckets: int) -> DataFrame:
    """Add ``__bucket``, ascending in the requested order; NULL values last.

    The quantile bounds are a scalar subquery evaluated once and attached as
    a column, then searched per row.
    """
    key = F.col(value).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.select(F.percentile_approx(key, probs, _ACCURACY)).scalar()
    with_bounds = df.withColumn("__bounds", bounds)
    below = _count_below(key, F.col("__bounds"), 0, buckets - 1)
    ordered = (F.lit(buckets - 1) - below) if descending else below
    bucket = F.when(key.isNull(), F.lit(buckets)).otherwise(ordered)
    return with_bounds.withColumn("__bucket", bucket).drop("__bounds")


def _with_offsets(df: DataFrame, value: str, descending: bool, buckets: int,
                  sum_col: str | None) -> DataFrame:
    bucket = "__bucket"
    tagged = _tag_buckets(df, value, descending, buckets)
    per_bucket = [F.count(F.lit(1)).alias("__n")]
    if sum_col:
        per_bucket.append(F.sum(sum_col).alias("__s"))
    sizes = tagged.groupBy(bucket).agg(*per_bucket)
    # The bucket table has at most buckets + 1 rows, so one task orders it.
    before = W.orderBy(bucket).rowsBetween(W.unboundedPreceding, -1)
    offsets = sizes.select(
        bucket,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_before"),
        *([F.coalesce(F.sum("__s").over(before), F.lit(0)).alias("__s_before")]
          if sum_col else []),
    )
    return tagged.join(F.broadcast(offsets), bucket)


def _order(value: str, descending: bool, tiebreak: Sequence[Column]) -> list[Column]:
    first = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return [first, *tiebreak]


def global_rank(df: DataFrame, value: str, name: str, descending: bool = True,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``rank()`` over all rows by ``value``: ties share a rank, gaps follow.

    NULL values rank last, all tied.
    """
    tagged = _with_offsets(df, value, descending, buckets, None)
    w = W.partitionBy("__bucket").orderBy(*_order(value, descending, []))
    return (tagged.withColumn(name, (F.rank().over(w) + F.col("__n_before")).cast("int"))
            .drop("__bucket", "__n_before"))


def global_row_number(df: DataFrame, value: str, name: str,
                      tiebreak: Sequence[Column] = (), descending: bool = True,
                      running_sum: tuple[str, str] | None = None,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``row_number()`` over all rows by ``value`` then ``tiebreak``.

    With ``running_sum=(column, name)`` also adds the sum of ``column`` over
    all rows up to and including this one in the same order.
    """
    sum_col = running_sum[0] if running_sum else None
    tagged = _with_offsets(df, value, descending, buckets, sum_col)
    w = W.partitionBy("__bucket").orderBy(*_order(value, descending, tiebreak))
    out = tagged.withColumn(name, (F.row_number().over(w) + F.col("__n_before")).cast("long"))
    drop = ["__bucket", "__n_before"]
    if running_sum:
        col, sum_name = running_sum
        frame = w.rowsBetween(W.unboundedPreceding, W.currentRow)
        within = F.sum(col).over(frame)
        out = out.withColumn(sum_name, F.coalesce(within, F.lit(0)) + F.col("__s_before"))
        drop.append("__s_before")
    return out.drop(*drop)
