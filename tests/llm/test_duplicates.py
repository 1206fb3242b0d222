"""Substring removal and the n-gram join agree with brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerlens.llm import ngram_join, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _without_repeats(rows, length):
    first, out = {}, []
    split = [(d, WORD.findall(t or "")) for d, t in rows]
    for d, w in split:
        for i in range(len(w) - length + 1):
            if d is not None:
                key = tuple(w[i:i + length])
                first[key] = min(first.get(key, d), d)
    for d, w in split:
        gone = {j for i in range(len(w) - length + 1) if d is not None and first[tuple(w[i:i + length])] < d
                for j in range(i, i + length)}
        out.append((d, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return sorted(out, key=str)


@pytest.mark.parametrize("group_rows", [20_000, 2])
def test_repeats_match_brute_force(spark, prose, odd_rows, group_rows):
    shared = prose(70, 99)
    rows = [(d, t) for d, t, _ in odd_rows]
    rows += [(100 + i, f"{prose(i * 3, i)} {shared}\n{prose(20, 50 + i)}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = substring_dedup.remove_repeats(docs, group_rows=group_rows).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in got), key=str) == \
        _without_repeats(rows, 50)


def test_removal_keeps_columns_and_white_space(spark, odd, nothing, prose):
    out = substring_dedup.remove_repeats(odd)
    assert out.columns == ["doc_id", "text", "source", "n_words", "size", "n_removed"]
    assert out.count() == odd.count()
    assert substring_dedup.remove_repeats(nothing).count() == 0
    text, words, gone = substring_dedup.cut_words(np.frombuffer(b" a b\n c\td ", np.uint8), [(1, 3)])
    assert (text, words, gone) == (b" a d ", 4, 2)


def _classes(rows, n, percent):
    sets = []
    for d, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append((d, {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()))
    parent = {d: d for d, _ in sets if d is not None}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if a is not None and b is not None and x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return sorted(((d, len(x), None if d is None else find(d)) for d, x in sets), key=str)


@pytest.mark.parametrize(("n", "percent", "block_rows"), [(3, 90, 4096), (5, 80, 3)])
def test_classes_match_brute_force(spark, prose, odd_rows, n, percent, block_rows):
    rng = random.Random(5)
    rows = [(d, t) for d, t, _ in odd_rows if d != 7]
    for i in range(60):  # near copies of three texts, a few words apart
        words = prose(120, i % 3).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "Changed"
        rows.append((100 + i, " ".join(words)))
    got = ngram_join.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), n, percent,
                                       block_rows=block_rows).collect()
    assert sorted(map(tuple, got), key=str) == _classes(rows, n, percent)


def test_join_of_nothing_and_one_row_stays(odd, nothing):
    assert ngram_join.duplicate_classes(nothing).count() == 0
    kept = ngram_join.keep_one(odd)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {1, 3, 4, 5, 6, 7, 8, 9}
