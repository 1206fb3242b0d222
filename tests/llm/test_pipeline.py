"""Every stage of the corpus pipeline on odd rows, and the whole of it on made-up tables."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def tables(spark, prose, scratch):
    """Documents with repeated ids, missing ids, copies, shared passages and benchmark passages."""
    secret = prose(60, 900)
    spark.createDataFrame([(1, secret), (None, "x" * 90), (2, None)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    plain = [(i, prose(120, i)) for i in range(1, 21)]
    copies = [(5, prose(120, 5)), (None, prose(120, 5)), (None, prose(120, 5)), (30, prose(120, 5) + " end"),
              (6, prose(120, 600))]  # the last only repeats an id
    quotes = [(40, prose(50, 41) + " " + secret), (None, secret + " " + prose(50, 42))]
    passage = prose(70, 800)
    shared = [(50, prose(80, 51) + " " + passage), (52, prose(80, 53) + " " + passage)]
    poor = [(60, None), (61, ""), (62, "too short"), (None, "again " * 100)]
    rows = [(i, t, "en", "ab"[n % 2] if n % 5 else None, len(t or ""))
            for n, (i, t) in enumerate(plain + copies + quotes + shared + poor)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_stages_on_odd_rows(spark, tables, prose):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda rows: sorted((r.doc_id for r in rows.collect()), key=str)

    clean = stages["quality rules"](spark, docs, tables)
    assert clean.count() == docs.count() - 4
    single = stages["near duplicates"](spark, clean, tables)
    assert sum(r.text.startswith(prose(120, 5)) for r in single.collect()) == 1
    others = [i for i in range(1, 21) if i != 5]  # 5 and its copies share an id or have none, so 30 stays for them
    assert ids(single) == sorted([*others, 30, 6, 40, None, 50, 52], key=str)
    cut = stages["repeated passages"](spark, single, tables)
    assert {r.doc_id for r in cut.collect() if prose(70, 800) in r.text} == {50}
    safe = stages["benchmark passages"](spark, cut, tables)
    assert ids(safe) == sorted([*others, 30, 6, 50, 52], key=str)
    assert safe.columns == docs.columns
    mixed = stages["source mix"](spark, safe, tables)
    assert mixed.columns == [*docs.columns, "taken"]
    assert all(r.taken > 0 for r in mixed.collect())


def test_the_whole_pipeline(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert out.count() == out.select("doc_id", "text").distinct().count() > 10


def test_no_documents(spark, scratch):
    for name, shape in (("documents", COLUMNS), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], shape).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
