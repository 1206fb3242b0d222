"""Turn raw documents into a training mix, stage by stage.

Each stage is a function of (spark, docs, tables_dir) that works on all rows
its predecessor kept. ``run`` writes every stage's rows as Parquet to the
shared folder and reads them back, so a later stage never repeats an earlier
one, whatever executors are lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontaminate, mixing, ngram_join, quality_rules, substring_dedup
from ledgerlens.session import ensure_checkpoint_dir, shared_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop poor documents, and template lines from the others."""
    ensure_checkpoint_dir(spark)
    return quality_rules.clean(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group with four fifths of their five-word shingles in common."""
    return ngram_join.keep_one(docs, n=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents left without words."""
    return (substring_dedup.remove_repeats(docs).where("n_removed < n_words or n_words = 0").select(*docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark."""
    return decontaminate.drop_quoting(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents so that sources meet their target weights; adds ``taken``, the words to read."""
    return mixing.sample(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
