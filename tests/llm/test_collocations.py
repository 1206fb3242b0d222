"""Mined phrases agree with a direct count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import collocations


def _direct(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        scored = []
        for p, a in found.items():
            if 100 * inside[p] < 80 * a:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def chatter():
    """Made-up text with few distinct words, long repeated passages and all kinds of separators."""
    rng = random.Random(4)
    words = "the The river of gold é日本 a-b north sea ice cold it's x".split()
    passage = " ".join(f"word{i}" for i in range(40))
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", " ! "])
                       for _ in range(rng.randint(0, 60)))
        rows.append((text + passage * (i % 7 == 0), rng.choice(["en", "de", None, "und"])))
    return [*rows, (None, "en"), ("", "fr"), (" \t.\n", "fr"), ("x " * 5_000, "xx"), ("one two", "")]


@pytest.mark.parametrize("top", [2_000, 5])
def test_phrases_match_a_direct_count(spark, chatter, top):
    docs = spark.createDataFrame([(*r, 1, "kept apart") for r in chatter], "text string, lang string, n int, phrase string")
    got = collocations.mine(docs.repartition(3), least=10, top=top).collect()
    assert sorted(tuple(r) for r in got) == _direct(chatter, 4, 10, top)


def test_words_that_are_also_names_of_languages_count_for_their_own_language(spark):
    rows = [("vive en. casa", "es")] * 12 + [("that es. house", "en")] * 15 + [("en la. en", "es")] * 11
    got = collocations.mine(spark.createDataFrame(rows, "text string, lang string").coalesce(1), least=10).collect()
    assert sorted(tuple(r) for r in got) == _direct(rows, 4, 10, 2_000)


def test_small_slices_give_the_same_phrases(spark, chatter, monkeypatch):
    docs = spark.createDataFrame(chatter, "text string, lang string").fillna("und").coalesce(1)
    whole = list(collocations._slices(docs.toArrow().to_batches()[0]))
    monkeypatch.setattr(collocations, "SLICE_BYTES", 2_000)
    parts = list(collocations._slices(docs.toArrow().to_batches()[0]))
    assert len(parts) > len(whole)
    assert sum(len(p.starts) for p in parts) == sum(len(p.starts) for p in whole)


def test_no_rows_give_no_phrases(spark, nothing):
    assert collocations.mine(nothing.selectExpr("text", "source as lang")).count() == 0
