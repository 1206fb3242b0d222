"""Connected components of a large undirected graph, as DataFrame rounds.

Alternates the large-star and small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
group-by (minimum neighbour per node, a partial aggregate) and a join back
on the node, so a node of huge degree is split by the skew-aware join rather
than handled by one task. The edge set shrinks towards one star per
component, rooted at the component's smallest label, in O(log^2 n) rounds.
Each round's edges are checkpointed to the shared checkpoint folder so the
plan stays short and a lost executor recomputes only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def _canonical(df: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, self loops and repeats removed."""
    return (df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m"))
    low = low.select("a", F.least("a", "m").alias("m"))
    # Every strictly larger neighbour b of node a is attached to min(a's neighbourhood).
    return _canonical(both.where(F.col("b") > F.col("a")).join(low, "a")
                      .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("a").agg(F.min("b").alias("m"))
    # Node a and all its smaller neighbours are attached to the smallest of them.
    moved = e.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _canonical(moved.unionByName(low.select("a", F.col("m").alias("b"))))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node hangs below exactly one root, and no root hangs below another."""
    if not e.groupBy("a").count().where("count > 1").isEmpty():
        return False
    return e.join(e.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()


def connected_components(edges: DataFrame, src: str, dst: str,
                         max_rounds: int = 200) -> DataFrame:
    """Label every node of the edge list with the smallest node of its component.

    Returns ``(node, component)`` with one row per node that appears in an
    edge. Node labels must be comparable (strings compare by code point).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = _canonical(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))).checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    members = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)
