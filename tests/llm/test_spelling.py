"""Spelling variants agree with a comparison of all words."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm import spelling


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _direct(words):
    form, out = {}, []
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("cell_rows", [20_000, 15])
def test_variants_match_a_comparison_of_all_words(spark, cell_rows, monkeypatch):
    monkeypatch.setattr(spelling, "LEAF", 8)
    monkeypatch.setattr(spelling.near_words, "__defaults__", (cell_rows, 200_000))
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(5, 7))): rng.choice([1, 2, 3, 4, 9, 30, 90])
             for _ in range(500)}
    words |= {"zzzzzzzzzzzzzzzzzzzz": 1, "zzzzzzzzzzzzzzzzzzzy": 8, "lonely": 4}
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    assert sorted((tuple(r) for r in spelling.group_variants(table).collect()), key=lambda r: r[0]) == _direct(words)


def test_words_are_compared_in_few_places_however_many_cells_there_are(spark, monkeypatch):
    def placed(batches):
        yield from (b.select(["word", "word", "n"]).rename_columns(["word", "near", "near_n"]) for b in batches)

    monkeypatch.setattr(spelling, "_search", placed)
    rng = random.Random(5)
    words = {"".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(9, 10))) for _ in range(4_000)}
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    assert spelling.near_words(table, cell_rows=50).count() < 6 * len(words)


def test_words_are_counted_over_all_rows(spark, odd, nothing):
    rows = [("Straße strasse STRASSE, Éclair's éclair", 1), ("straße日本éclair x×÷ab", 2), (None, 3), ("", 4), ("four", 5)]
    docs = spark.createDataFrame(rows, "text string, word int")
    got = {r.word: r.n for r in spelling.count_words(docs, least=1).collect()}
    assert got == {"straße": 2, "strasse": 2, "Éclair": 1, "éclair": 2, "x×÷ab": 1}
    assert spelling.group_variants(spelling.count_words(odd)).count() > 0
    assert spelling.group_variants(spelling.count_words(nothing)).count() == 0
