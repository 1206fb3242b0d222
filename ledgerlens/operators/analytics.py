"""Reusable analytic building blocks of the reports.

Each works on any DataFrame and returns a DataFrame; none collects data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.functions import month_start, quarter_start, ratio_pct
from ledgerlens.operators.ranking import computed_once, global_rank


def bucketed_sum(df: DataFrame, keys: Sequence[str], value: Column | str,
                 measure: Column, buckets: Sequence[tuple[str, int | None, int | None]],
                 extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One sum of ``value`` per inclusive range of ``measure``, in one pass.

    ``buckets`` is a list of ``(name, low, high)``; ``None`` leaves an end
    open. A row outside a bucket adds 0 to it, so an empty bucket is 0 and
    only a bucket holding every row of a group with NULL values is NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    aggs = list(extra_aggs)
    for name, low, high in buckets:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (measure >= low)
        if high is not None:
            cond = cond & (measure <= high)
        aggs.append(F.sum(F.when(cond, v).otherwise(0)).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def conditional_rate(condition: Column, total: Column | None = None,
                     digits: int = 1) -> tuple[Column, Column]:
    """Count of rows meeting ``condition`` and its percentage of all rows.

    Returns two aggregate expressions for use in ``agg``; the percentage is
    rounded half away from zero to ``digits`` decimals.
    """
    met = F.count_if(condition)
    all_rows = total if total is not None else F.count(F.lit(1))
    return met, F.round(F.lit(100.0) * met / all_rows, digits)


def period_start(date_col: Column | str, grain: str) -> Column:
    if grain == "month":
        return month_start(date_col)
    if grain == "quarter":
        return quarter_start(date_col)
    if grain == "year":
        c = F.col(date_col) if isinstance(date_col, str) else date_col
        return F.trunc(c, "year")
    raise ValueError(f"unknown grain {grain!r}")


def period_rollup(df: DataFrame, date_col: str, grain: str, keys: Sequence[str],
                  aggs: Sequence[Column], period_name: str | None = None) -> DataFrame:
    """Aggregate by the first day of a calendar month, quarter or year."""
    name = period_name or grain
    return df.groupBy(period_start(date_col, grain).alias(name), *keys).agg(*aggs)


def period_over_period(df: DataFrame, period: str, measures: Sequence[str],
                       keys: Sequence[str] = (), prefix: str = "prev_") -> DataFrame:
    """Add each measure's previous value, ``<measure>_change`` and ``<measure>_change_pct``.

    The percentage is rounded half away from zero to 1 decimal, and NULL when
    the previous value is 0 or missing.
    "Previous" is the preceding row in period order within ``keys`` (the
    previous period that has data; gaps are not filled). A NULL period sorts
    first. The input must already be one row per key and period, which keeps
    each window partition as small as the number of periods.
    """
    w = W.partitionBy(*keys).orderBy(F.col(period).asc_nulls_first())
    out = df
    for m in measures:
        out = out.withColumn(f"{prefix}{m}", F.lag(m).over(w))
        change, before = F.col(m) - F.col(f"{prefix}{m}"), F.col(f"{prefix}{m}")
        out = out.withColumns({f"{m}_change": change, f"{m}_change_pct": ratio_pct(change, before, 1)})
    return out


def running_total(df: DataFrame, measure: str, order: str, keys: Sequence[str],
                  name: str) -> DataFrame:
    """Cumulative sum of ``measure`` within each key, in ``order``.

    Uses the RANGE frame up to the current row, so rows tied on ``order``
    share a total. A NULL ``order`` sorts first and is included in every
    later total.
    """
    w = (W.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
         .rangeBetween(W.unboundedPreceding, W.currentRow))
    return df.withColumn(name, F.sum(measure).over(w))


def share_and_rank(df: DataFrame, measure: str, share_name: str, rank_name: str,
                   digits: int = 2) -> DataFrame:
    """Each row's exact share of the grand total of ``measure`` and its rank (gaps after ties).

    ``df`` is computed once for the total and the rank. The total is a scalar
    subquery and the rank is distributed (``operators.ranking``), so neither
    moves all rows into one task.
    """
    df = computed_once(df)
    total = df.agg(F.sum(measure).cast("decimal(35,2)")).scalar()
    shared = df.withColumn(share_name, ratio_pct(F.col(measure), total, digits))
    return global_rank(shared, measure, rank_name)
