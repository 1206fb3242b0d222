"""Encoding and decoding agree with the tokenizers library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")


def test_tokens_match_the_library(spark, definition, odd_rows):
    rng = random.Random(5)
    texts = ["Hello  World's 5th <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "ΑΣ İstanbul é́ \xa0　x\x1c\x85",
             "日本語" * 500, "😂" * 50 + "'S'LL", "a" * 3_000]
    texts += ["".join(rng.choice("abcdelorst' é.") for _ in range(150)) for _ in range(60)]
    texts += ["".join(rng.choice("ab") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    rows = [(i, t) for i, t, _ in odd_rows] + [(100 + i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "kept apart") for r in rows], "doc_id long, text string, ids string").coalesce(2)
    got = bpe.decode(bpe.encode(docs, definition), definition).collect()
    library = Tokenizer.from_str(definition)
    expected = [(i, ids, library.decode(ids, skip_special_tokens=False)) for i, ids in
                ((i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_odd_ids_and_no_rows(spark, definition, nothing):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [-1, 320, None, 10**6])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in bpe.decode(rows, definition).collect()} == {1: "", 2: "", 3: "a</w>"}
    assert bpe.encode(nothing, definition).count() == 0


def test_other_tokenizer_files_are_refused():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError):
        bpe.vocabulary(path.read_text("utf-8"))
