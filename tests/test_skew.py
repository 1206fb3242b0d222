"""Salted joins give the same rows as plain joins when one key holds a large share."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.skew import hot_keys, salted_join


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(9)
    big = [(("HOT" if rnd.random() < 0.4 else f"k{rnd.randint(0, 300)}") if rnd.random() > 0.02
            else None, i, rnd.randint(0, 5)) for i in range(4000)]
    small = [(f"k{i}", i * 10) for i in range(0, 300, 2)] + [("HOT", -1)]
    return (spark.createDataFrame(big, "k string, i int, v int"),
            spark.createDataFrame(small, "k string, w int"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_hot_keys_bounded_and_found(skewed):
    big, _ = skewed
    salts = dict(hot_keys(big, "k", partitions=8).collect())
    assert salts["HOT"] == 4 and len(salts) <= 16


@pytest.mark.parametrize("partitions", [2, 8, 200])
def test_copies_stay_in_proportion_to_the_partitions(skewed, partitions):
    salts = [r["salts"] for r in hot_keys(skewed[0], "k", partitions).collect()]
    assert sum(salts) <= 3 * partitions


def test_repeated_rows_and_missing_keys_spread(spark):
    rows = spark.range(0, 4000, 1, 8).select(F.when(F.col("id") % 4 > 0, "HOT").alias("k"))
    other = spark.createDataFrame([("HOT", 1)], "k string, w int")
    salts = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in salts}
    for k, v in salts.items():
        spark.conf.set(k, v)
    try:
        tasks = (salted_join(rows, other, "k", "left", partitions=8)
                 .groupBy(F.spark_partition_id().alias("task"), "k").count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 4000
    assert len({r["task"] for r in tasks if r["k"]}) > 1
    assert len({r["task"] for r in tasks if r["k"] is None}) > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, how):
    big, small = skewed
    got = salted_join(big, small, "k", how, partitions=5)
    want = big.join(small, "k", how)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)
