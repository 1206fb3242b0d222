"""Supervised quality classifier with subword embeddings.

Words, pairs of neighbouring words and character n-grams within words are
hashed into buckets; each bucket has a learned vector. A document is the mean
of its vectors, followed by a linear layer and softmax. Training is stochastic
gradient descent in numpy over a bounded sample of labelled documents.

The model is linear in the mean, so for scoring each bucket's vector is
multiplied with the output layer once, and a document's score needs one number
per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx

BITS = 16


def features(raw: np.ndarray) -> np.ndarray:
    """Buckets of all words, word pairs and 3- and 5-byte n-grams of a text.

    Word pairs are hashed by the difference of their words, so any word
    followed by itself falls into one bucket.
    """
    starts, ends = tx.word_spans(raw)
    words = tx.word_hashes(raw, starts, ends)
    parts = [words, tx.mix(words[1:] - words[:-1])]
    space = np.concatenate([[0], np.cumsum(tx.WHITE_SPACE[raw])])
    for n in (3, 5):
        grams = tx.byte_grams(raw, n)
        # A gram may begin or end with the white space around a word, but not span two words.
        inner = space[n - 1:n - 1 + len(grams)] == space[1:1 + len(grams)]
        parts.append(tx.mix(grams[inner] + np.uint64(n << 48)))
    return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class QualityModel:
    """One log-odds value per bucket, the bias, and the score of a text without features."""

    buckets: np.ndarray
    bias: float

    def score(self, raw: np.ndarray | None) -> float:
        """Probability that the text is of good quality."""
        found = features(raw) if raw is not None and len(raw) else np.zeros(0, np.int64)
        odds = self.bias + (float(self.buckets[found].mean()) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def train(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dim: int = 16, epochs: int = 8,
          rate: float = 0.5, seed: int = 0) -> QualityModel:
    """Fit to documents given as (distinct buckets, their share of all n-grams)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    out, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(samples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(samples)):
            at, share = samples[i]
            now = rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[at]
            odds = mean @ out + bias
            guess = np.exp(odds - odds.max())
            error = guess / guess.sum()
            error[labels[i]] -= 1
            back = out @ error
            out -= now * np.outer(mean, error)
            bias -= now * 0.1 * error
            # Shares are tiny for long texts; dividing by their norm gives every text an equal say.
            vectors[at] -= (now / max(float(share @ share), 1e-3) ** 0.5) * share[:, None] * back
    return QualityModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("label", pa.int32()), ("at", pa.binary()), ("share", pa.binary())])
    for b in batches:
        at, share = [], []
        for raw in tx.texts(b.column("text")):
            found, n = np.unique(features(raw), return_counts=True)
            at.append(found.astype("<i4").tobytes())
            share.append((n / max(n.sum(), 1)).astype("<f4").tobytes())
        yield tx.batch(schema, b.column("label"), at, share)


def fit(labelled: DataFrame, sample_docs: int = 6_000, **training) -> QualityModel:
    """Learn from ``labelled`` (text, label 0 or 1), about ``sample_docs`` rows chosen by a hash of the text."""
    labelled = labelled.where("text is not null and label in (0, 1)").select("text", F.col("label").cast("int").alias("label"))
    share = min(1.0, sample_docs / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = chosen.mapInArrow(_shares, "label int, at binary, share binary").collect()
    rows = sorted((r for r in rows if r.at), key=lambda r: (bytes(r.at), r.label))
    if not rows:
        return QualityModel(np.zeros(1 << BITS), 0.0)
    return train([(np.frombuffer(r.at, "<i4"), np.frombuffer(r.share, "<f4")) for r in rows],
                 np.array([r.label for r in rows]), **training)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; null and empty texts get the model's bias."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield tx.batch(schema, b.column("doc_id"), [model.score(raw) for raw in tx.texts(b.column("text"))])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
