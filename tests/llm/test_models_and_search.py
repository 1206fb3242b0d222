"""Language, quality, licences, benchmark passages and archives."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, language_id, license_scan, quality_model, warc


@pytest.fixture(scope="module")
def corpus(spark):
    """Real rows of the small tables, split into learning and held-out documents."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", F.xxhash64("doc_id") % 3 == 0)
    return docs, spark.read.parquet(f"{folder}/labels.parquet")


def test_language_of_held_out_documents(corpus, odd, nothing):
    docs, _ = corpus
    model = language_id.fit(docs.where("not held_out"))
    found = language_id.predict(docs.where("held_out"), model).join(docs, "doc_id").where("lang is not null")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    assert found.where("score < 0 or score > 1").isEmpty()
    by_id = {r.doc_id: r.lang_pred for r in language_id.predict(odd, model).collect()}
    assert [by_id[i] for i in (3, 4, 5)] == ["und"] * 3 and by_id[8] != "und"
    assert language_id.predict(nothing, model).count() == 0
    empty = language_id.fit(nothing.withColumn("lang", F.lit("x")))
    assert {r.lang_pred for r in language_id.predict(odd, empty).collect()} == {"und"}


def test_quality_of_held_out_documents(corpus, odd, nothing):
    docs, labels = corpus
    rows = docs.join(labels, "doc_id").withColumn("label", F.col("quality"))
    model = quality_model.fit(rows.where("not held_out"))
    found = quality_model.score(docs.where("held_out"), model).join(labels, "doc_id")
    assert found.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() >= 0.95 * found.count()
    assert quality_model.score(odd, model).where("score between 0 and 1").count() == odd.count()
    nothing_learned = quality_model.fit(nothing.withColumn("label", F.lit(1)))
    assert {r.score for r in quality_model.score(odd, nothing_learned).collect()} == {0.5}


def test_licences_are_found_anywhere(spark, prose, odd, nothing):
    mit = "RELEASED   under the\nMIT license"
    notice = license_scan.TEMPLATES["GPL-3.0"][1]
    rows = [(i, f"{prose(i * 5, i)} {mit} {prose(400 - i, i + 1)}") for i in range(40)]
    rows += [(50, f"{prose(333, 1)} {notice}"), (51, "Licensed under CC BY-NC 4.0."), (52, "released under the license"),
             (53, prose(9_000, 3))]
    got = {(r.doc_id, r.license) for r in
           license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(i, "MIT") for i in range(40)} | {(50, "GPL-3.0"), (51, "CC-BY-NC-4.0")}
    assert license_scan.scan(odd).isEmpty() and license_scan.scan(nothing).isEmpty()


def test_notices_that_differ_in_one_word_are_told_apart(spark, prose):
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
           "option) any later version.")
    notices = {"CC-BY-4.0": creative.format(""), "CC-BY-NC-4.0": creative.format("-NonCommercial"),
               "CC-BY-SA-4.0": creative.format("-ShareAlike"), "CC-BY-NC-SA-4.0": creative.format("-NonCommercial-ShareAlike"),
               "GPL-2.0": gnu.format("", 2), "GPL-3.0": gnu.format("", 3), "LGPL-2.1": gnu.format("Lesser ", 2.1),
               "LGPL-3.0": gnu.format("Lesser ", 3), "AGPL-3.0": gnu.format("Affero ", 3)}
    rows = [(i, f"{prose(50 + i, i)} {text} {prose(90, i)}") for i, text in enumerate(notices.values())]
    rows.append((100, "Released under the MIT License. Licensed under CC BY 4.0."))
    got = sorted((r.doc_id, r.license) for r in
                 license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [*enumerate(notices), (100, "CC-BY-4.0"), (100, "MIT")]


def test_very_short_statements_are_never_missed(prose):
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    texts = (f"{prose(20 + i % 16, i)} All rights reserved. {prose(30, -i)}" for i in range(14_000, 14_100))
    assert all("Proprietary" in index.find(np.frombuffer(text.encode(), np.uint8), 90) for text in texts)


def test_edited_benchmark_passages_are_found(spark, prose, odd, nothing):
    rng, rows = random.Random(1), []
    items = [(i, prose(25, 900 + i)) for i in range(12)] + [(90, None), (91, "tiny"), (None, prose(30, 1))]
    for i, text in items[:12]:
        quote = list(text.upper() if i % 2 else text)
        for at in range(40, len(quote), 60):  # one edit in 60 characters
            quote[at] = rng.choice(["", "zz", "q"])
        rows.append((i, f"{prose(30 * i, i)}\n{''.join(quote)} {prose(50, i)}"))
    rows += [(100 + i, prose(300, 5_000 + i)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 1_000):
        got = decontaminate.find_passages(docs, benchmark, block_chars=block).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(12)}
    assert {r.doc_id for r in decontaminate.drop_quoting(docs, benchmark).collect()} == {100 + i for i in range(20)}
    assert decontaminate.find_passages(odd, benchmark.limit(12)).isEmpty()
    assert decontaminate.drop_quoting(odd, benchmark.limit(0)).count() == odd.count()
    assert decontaminate.find_passages(nothing, benchmark).isEmpty()


def test_archives_return_what_was_written(spark, prose, scratch):
    page = f"<p>é {prose(400, 1)}</p>"
    rows = [(1, "http://a/\n1", page), (2, "http://a/2", page), (5, None, page), (3, "http://a/3", "short"),
            (4, "http://a/4", "short"), (6, "http://a/6", None), (None, "http://a/n", page), (7, "http://a/7", "")]
    rows += [(100 + i, f"http://b/{i}", f"<html>{prose(300, i)}</html>") for i in range(60)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, refers_to int")
    warc.write_archives(pages, f"{scratch}/warc", archive_bytes=20_000)
    got = warc.read_archives(spark, f"{scratch}/warc").collect()
    assert not [r.problem for r in got if r.problem]
    response = {r.page_id: r.payload.decode() for r in got if r.record_type == "response"}
    assert response == {i: html or "" for i, _, html in rows if i not in (1, 2)}
    assert {(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"} == {(1, 5), (2, 5)}
    assert {r.payload_bytes for r in got if r.page_id in (1, 2, 5)} == {len(page.encode())}


def test_damaged_records_are_reported():
    good = warc.record(1, "http://a", b"payload", None, False, "2000-01-01T00:00:00Z")
    assert warc.parse(good)["problem"] is None and warc.parse(good)["payload"] == b"payload"
    for bad in (good[:-6], good.replace(b"payload", b"PAYLOAD"), b"junk", good.replace(b"WARC-Type", b"Other")):
        assert warc.parse(bad)["problem"]
