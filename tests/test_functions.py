"""Column helpers: exact half-away-from-zero percentages and strict parsing."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import ratio_pct, round_half_up, strict_amount, strict_date, utc_date


def _expected(n, d, digits, scale=100):
    """scale * n / d rounded half away from zero (28 significant digits is exact enough here)."""
    if d == 0:
        return None
    exact = Decimal(scale) * Decimal(n) / Decimal(d)
    return float(exact.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_ratio_pct_matches_decimal_rounding(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(3000):
        d = Decimal(rnd.choice([1, 3, 7, 8, 40, 400, 2000, 123457])) / 100
        n = Decimal(rnd.randint(-500000, 500000)) / 100
        rows.append((n, d))
    # exact ties: 1/8 = 12.5%, 1/16 = 6.25%, 1/40 = 2.5%
    rows += [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")),
             (Decimal("1.00"), Decimal("16.00")), (Decimal("1.00"), Decimal("40.00")),
             (Decimal("5.00"), Decimal("0.00"))]
    df = spark.createDataFrame(rows, "n decimal(25,2), d decimal(25,2)")
    for digits in (1, 2):
        got = df.select("n", "d", ratio_pct(F.col("n"), F.col("d"), digits).alias("r")).collect()
        for r in got:
            assert r["r"] == _expected(r["n"], r["d"], digits), (r, digits)


def test_round_half_up_on_count_ratios(spark):
    rows = [(n, d) for d in range(1, 60) for n in range(0, d + 1)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select("n", "d", round_half_up(F.lit(100.0) * F.col("n") / F.col("d"), 1).alias("r"))
    for r in got.collect():
        assert r["r"] == _expected(r["n"], r["d"], 1)


def test_strict_parsers(spark):
    # made-up raw feed values
    texts = ["2024-02-29", "2023-02-29", "2024-2-9", "02/09/2024", " 2024-02-09", "", None,
             "2024-02-09\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_date("t")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None]
    amounts = ["12", "-12.5", "0.05", "1,000.00", "12.345", "1234567890123.99",
               "12345678901234", "N/A", " 5", "5\n", ""]
    df = spark.createDataFrame([(t,) for t in amounts], "t string")
    got = [r[0] for r in df.select(strict_amount("t")).collect()]
    assert got == [Decimal("12.00"), Decimal("-12.50"), Decimal("0.05"), None, None,
                   Decimal("1234567890123.99"), None, None, None, None, None]


def test_utc_date_ignores_session_time_zone(spark):
    stamp = dt.datetime(2024, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(stamp,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
