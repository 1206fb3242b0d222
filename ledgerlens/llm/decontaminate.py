"""Find passages of a benchmark in documents, allowing a few edits.

Each benchmark item is cut into overlapping probes. By the q-gram lemma, a
region within ``e`` edits of a probe of ``m`` bytes shares at least
``m - q + 1 - q * e`` of its q-grams with it, all on diagonals (position in the
text minus position in the probe) at most ``e`` apart. Shared q-grams are
counted in overlapping diagonal bands; bands that reach the bound are verified
by an alignment that stays within the band.

The benchmark is sent to all tasks in blocks of bounded size, and every block
meets all documents in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx

Q = 12
_FILTER_BITS = 21
_FOLD = np.where(tx.WHITE_SPACE, 32, tx.LOWER).astype(np.uint8)


def qgrams(raw: np.ndarray) -> np.ndarray:
    """A 64-bit key of every 12 bytes."""
    eight = tx.byte_grams(raw, 8)
    return (eight[:-4] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[4:] * np.uint64(0xC2B2AE3D27D4EB4F))


@dataclass
class Probes:
    """Probes of one block of items with an index of their q-grams."""

    items: np.ndarray
    texts: list[np.ndarray]
    edits: np.ndarray
    keys: np.ndarray
    probe: np.ndarray
    position: np.ndarray
    present: np.ndarray


def build_probes(items: list[tuple[int, str]], length: int, edit_percent: int) -> Probes:
    """Probes of ``length`` bytes at half that distance; a shorter item is one probe, exact if very short."""
    ids, parts = [], []
    for item, text in items:
        raw = _FOLD[np.frombuffer(text.strip().encode(), np.uint8)]
        last = max(len(raw) - length, 0)
        for at in sorted({*range(0, last, length // 2), last}):
            ids.append(item)
            parts.append(raw[at:at + length])
    sizes = np.array([len(p) for p in parts], np.int64)
    # The lemma needs a positive bound, which limits the edits of short probes.
    edits = np.clip(np.minimum(sizes * edit_percent // 100, (sizes - Q) // Q), 0, None)
    grams = [qgrams(p) for p in parts]
    keys = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
    probe = np.repeat(np.arange(len(parts)), [len(g) for g in grams])
    position = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[(keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    return Probes(np.array(ids, np.int64), parts, edits, keys[order], probe[order], position[order], present)


def candidates(raw: np.ndarray, probes: Probes) -> list[tuple[int, int]]:
    """(probe, first diagonal of the band) wherever enough q-grams are shared."""
    if len(raw) < Q or not len(probes.keys):
        return []
    grams = qgrams(raw)
    at = np.flatnonzero(probes.present[(grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
    low = np.searchsorted(probes.keys, grams[at], "left")
    n = np.searchsorted(probes.keys, grams[at], "right") - low
    if not n.any():
        return []
    hit = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    probe = probes.probe[hit]
    step = probes.edits[probe] + 1
    band = (np.repeat(at, n) - probes.position[hit] + (1 << 20)) // step
    # Bands are two steps wide and one apart, so edits cannot push a match out of all of them.
    places = np.stack([np.concatenate([probe, probe]), np.concatenate([band, band - 1]),
                       np.concatenate([np.repeat(at, n)] * 2)])
    places = np.unique(places, axis=1)  # a place in the text counts once per band
    both, found = np.unique(places[:2], axis=1, return_counts=True)
    sizes = np.array([len(probes.texts[p]) for p in both[0]])
    edits = probes.edits[both[0]]
    enough = found >= np.maximum(1, sizes - Q + 1 - Q * edits)
    return [(int(p), int(b) * (int(probes.edits[p]) + 1) - (1 << 20)) for p, b in both[:, enough].T]


def banded_distance(raw: np.ndarray, probe: np.ndarray, diagonal: int, width: int) -> int:
    """Fewest edits between the probe and any stretch of text on the given diagonals."""
    slack = np.arange(width)
    padded = np.full(len(probe) + width + 1, 256, np.int64)
    a, b = max(diagonal, 0), min(diagonal + len(padded), len(raw))
    if b > a:
        padded[a - diagonal:b - diagonal] = raw[a:b]
    cost = np.zeros(width, np.int64)
    for i, byte in enumerate(probe):
        step = cost + (padded[i:i + width] != byte)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - slack) + slack
    return int(cost.min())


def _scan(probes: Probes):
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()),
                        ("first_byte", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows: list[tuple[int, int, int, int]] = []
            for i, raw in enumerate(tx.texts(b.column("text"))):
                best: dict[int, tuple[int, int]] = {}
                folded = _FOLD[raw] if raw is not None else tx.LOWER[:0]
                for p, diagonal in candidates(folded, probes):
                    allowed = int(probes.edits[p])
                    edits = banded_distance(folded, probes.texts[p], diagonal, 2 * (allowed + 1))
                    if edits <= allowed:
                        item = int(probes.items[p])
                        best[item] = min(best.get(item, (edits, diagonal)), (edits, diagonal))
                rows += [(i, item, edits, max(at, 0)) for item, (edits, at) in best.items()]
            of, items, edits, first = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield tx.batch(schema, b.column("doc_id").take(pa.array(of, pa.int64())), items, edits, first)
    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 80, edit_percent: int = 5,
                  block_chars: int = 1 << 20) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``first_byte`` for each benchmark item that a document quotes.

    A document quotes an item if it holds a probe of it within the allowed
    edits, so any passage of one and a half ``length`` bytes is found. Case and
    kinds of white space do not matter. Items under 12 bytes have no q-gram and
    match nothing; null items and texts are skipped.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        probes = build_probes(sorted((r.item_id, r.text) for r in block), length, edit_percent)
        found.append(docs.mapInArrow(_scan(probes), "doc_id long, item_id long, edits int, first_byte long"))
    return reduce(DataFrame.unionByName, found)


def drop_quoting(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` whose text quotes no benchmark item, whatever their ids."""
    text_key = F.xxhash64("text").alias("doc_id")
    quoting = find_passages(docs.select(text_key, "text"), benchmark, **limits).select("doc_id").distinct()
    return docs.join(quoting.withColumnRenamed("doc_id", "_key"), F.xxhash64(docs["text"]) == F.col("_key"), "left_anti")
