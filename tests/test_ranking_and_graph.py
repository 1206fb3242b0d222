"""Distributed ranks and connected components agree with brute-force versions."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.ranking import global_rank, global_row_number


def _values(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        roll = rnd.random()
        if roll < 0.1:
            v = None
        elif roll < 0.4:
            v = Decimal(rnd.choice([0, 5, 10, 10, 250]))
        else:
            v = Decimal(rnd.randint(-1000, 100000)) / 100
        out.append((f"k{i:04d}", v))
    return out


def test_global_rank_matches_window(spark):
    df = spark.createDataFrame(_values(500, 1), "k string, v decimal(15,2)").repartition(7)
    got = {r["k"]: r["r"] for r in global_rank(df, "v", "r", buckets=16).collect()}
    want = {r["k"]: r["r"] for r in df.withColumn(
        "r", F.rank().over(W.orderBy(F.col("v").desc_nulls_last()))).collect()}
    assert got == want


def test_global_row_number_and_running_sum_match_window(spark):
    df = spark.createDataFrame(_values(400, 2), "k string, v decimal(15,2)").where("v is not null")
    out = global_row_number(df, "v", "pos", tiebreak=[F.col("k").asc()],
                            running_sum=("v", "cum"), buckets=8)
    w = W.orderBy(F.col("v").desc(), F.col("k"))
    want = df.select("k", F.row_number().over(w).alias("pos"),
                     F.sum("v").over(w.rowsBetween(W.unboundedPreceding, 0)).alias("cum"))
    assert sorted(map(tuple, out.select("k", "pos", "cum").collect())) == \
        sorted(map(tuple, want.collect()))


def test_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "k string, v double")
    assert global_rank(df, "v", "r").count() == 0


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e}
    comp = {x: find(x) for x in nodes}
    return {x: min(y for y in nodes if comp[y] == comp[x]) for x in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 300):03d}", f"n{rnd.randint(0, 300):03d}") for _ in range(250)]
    # a long chain, the worst case for plain label propagation
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(120)]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    want = _union_find([(a, b) for a, b in edges if a != b])
    assert got == want


def test_components_of_a_chain_and_of_many_small_graphs(spark):
    chain = spark.createDataFrame([("4", "3"), ("6", "4"), ("7", "2"), ("7", "6")], "a string, b string")
    got = sorted(map(tuple, connected_components(chain, "a", "b").collect()))
    assert got == [(x, "2") for x in "23467"]
    rng, edges, parent = random.Random(3), [], {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for g in range(300):
        for _ in range(rng.randint(1, 7)):
            a, b = (f"{g:03d}-{rng.randint(0, 7)}" for _ in range(2))
            edges.append((a, b))
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(edges, "a string, b string"), "a", "b").collect()
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert sorted(map(tuple, found)) == sorted((x, find(x)) for x in linked)
