"""Language identification by nearest centroid.

A text is a vector of hashed character n-grams (two, three and four bytes of
UTF-8, letters only), weighted by TF-IDF and scaled to length one. Each language
has several centroids, found by clustering its training texts, because one
language holds several kinds of text. The closest centroid by cosine names
the language; a text too far from all of them is marked as rejected.

Fitting looks at a bounded sample per language; predicting is one pass in
which every task holds only the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx

BITS = 12
UNDETERMINED = "und"
#: Everything that is no letter becomes a space, A-Z become a-z.
_FOLD = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)
_ASCII_LETTER = np.array([chr(b).isalpha() if b < 128 else False for b in range(256)])


def has_letter(raw: np.ndarray) -> bool:
    """Whether any character is a letter of any script."""
    if _ASCII_LETTER[raw].any():
        return True
    return bool((raw > 127).any()) and any(map(str.isalpha, raw.tobytes().decode("utf-8", "replace")))


def counts(raw: np.ndarray) -> np.ndarray:
    """How often each n-gram bucket occurs; anything between two words counts as one space."""
    raw = _FOLD[raw]
    raw = raw[~((raw == 32) & (np.append(raw[1:], 32) == 32))]
    total = np.zeros(1 << BITS, np.int64)
    for n in (2, 3, 4):
        total += np.bincount(tx.buckets(tx.byte_grams(raw, n) + np.uint64(n << 40), BITS), minlength=1 << BITS)
    return total


def _vector(raw: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts(raw)) * idf
    return weighted / max(np.linalg.norm(weighted), 1e-12)


@dataclass
class Centroids:
    """Fitted model: bucket weights, one row per centroid, its language and its smallest accepted cosine."""

    idf: np.ndarray
    rows: np.ndarray
    languages: list[str]
    least: np.ndarray

    def predict(self, raw: np.ndarray | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid and whether that is too far."""
        if raw is None or not self.languages or not has_letter(raw):
            return UNDETERMINED, 0.0, True
        cosine = self.rows @ _vector(raw, self.idf)
        best = int(np.argmax(cosine))
        return self.languages[best], float(np.clip(cosine[best], 0, 1)), bool(cosine[best] < self.least[best])


def _cluster(x: np.ndarray, k: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starting points; centroids and each row's cluster."""
    centre = [x.mean(axis=0)]
    while len(centre) < min(k, len(x)):
        centre.append(x[np.argmin((x @ np.stack(centre).T).max(axis=1))])
    centre = np.stack(centre)
    for _ in range(rounds):
        of = np.argmax(x @ centre.T, axis=1)
        centre = np.stack([x[of == i].mean(axis=0) if (of == i).any() else c for i, c in enumerate(centre)])
        centre /= np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-12)
    return centre, np.argmax(x @ centre.T, axis=1)


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("lang", pa.string()), ("counts", pa.binary())])
    for b in batches:
        rows = [None if raw is None or not has_letter(raw) else np.minimum(counts(raw), 65_535).astype("<u2").tobytes()
                for raw in tx.texts(b.column("text"))]
        yield tx.batch(schema, b.column("lang"), rows)


def fit(labelled: DataFrame, per_language: int = 1_000, clusters: int = 4, reject_share: float = 0.005) -> Centroids:
    """Learn from ``labelled`` (text, lang), about ``per_language`` texts of each language.

    A cluster's smallest accepted cosine leaves out ``reject_share`` of its
    own texts. Rows without a language are skipped.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text")
    sample = [(r.lang, np.frombuffer(r.counts, "<u2")) for r in
              chosen.mapInArrow(_sample_counts, "lang string, counts binary").where("counts is not null").collect()]
    if not sample:
        return Centroids(np.ones(1 << BITS), np.zeros((0, 1 << BITS)), [], np.zeros(0))
    sample.sort(key=lambda r: (r[0], r[1].tobytes()))  # the same model whatever order the tasks finish in
    found = np.stack([c for _, c in sample])
    idf = np.log((1 + len(found)) / (1 + (found > 0).sum(axis=0))) + 1
    x = (np.log1p(found) * idf).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    names = np.array([lang for lang, _ in sample])
    rows, languages, least = [], [], []
    for lang in sorted(set(names)):
        own = x[names == lang]
        centre, of = _cluster(own, clusters)
        for i, c in enumerate(centre):
            if (of == i).any():
                rows.append(c)
                languages.append(str(lang))
                least.append(np.quantile(own[of == i] @ c, reject_share))
    return Centroids(idf, np.stack(rows), languages, np.array(least))


def predict(docs: DataFrame, model: Centroids) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine) and ``rejected`` for every row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0. A rejected
    text keeps its nearest language, so the caller decides how strict to be.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
                        ("rejected", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [model.predict(raw) for raw in tx.texts(b.column("text"))]
            yield tx.batch(schema, b.column("doc_id"), *(zip(*found, strict=True) if found else ([], [], [])))

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean"))
