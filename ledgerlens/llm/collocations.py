"""Word phrases that occur together far more often than their parts do apart, per language.

The corpus is a weighted de Bruijn graph: nodes are runs of ``longest - 1``
words, edges are runs of ``longest`` words with their number of occurrences, and
neighbouring edges overlap in a node.

1. Hashed cells count the words and word pairs of all rows, then the longer
   phrases made of frequent pairs. A phrase outside the full cells is rare for
   certain, and the set of full cells has a fixed size however large the corpus.
2. Every word starts exactly one edge, which ends early where its piece ends or
   where one more word would make it rare. Each task joins edges that always
   follow one another into one path with one count.
3. The edges are summed. A shorter phrase occurs as often as the edges that begin
   with it: the flow out of its node plus the edges that end there. The empty phrase
   so counts all words.
4. Cuts, scores and containment need frequent phrases only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx
from ledgerlens.llm.cells import cells_of, count_cells
from ledgerlens.session import ensure_checkpoint_dir

#: Bytes of text handled at once.
SLICE_BYTES = 4 << 20
_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_BLANKS = np.isin(np.arange(256), [0x20, 0x09])
_PATHS = pa.schema([("lang", pa.string()), ("path", pa.string()), ("edges", pa.int32()), ("n", pa.int64())])


class Words:
    """All words of some rows, in order, in one buffer where single spaces separate a piece's words."""

    def __init__(self, rows: pa.RecordBatch):
        texts = [t if t is not None else np.zeros(0, np.uint8) for t in tx.texts(rows.column("text"))]
        raw = np.concatenate([part for t in texts for part in (t, np.array([10], np.uint8))])
        ends_of_text = np.cumsum([len(t) + 1 for t in texts])
        raw = np.where(_BLANKS[raw], np.uint8(32), tx.LOWER[raw])
        keep = (raw != 32) | np.concatenate([[True], raw[:-1] != 32])
        self.raw, ends_of_text = raw[keep], np.cumsum(keep)[ends_of_text - 1]
        self.starts, self.ends = tx.word_spans(self.raw, _BLANKS | _BREAKS)
        self.langs = rows.column("lang").dictionary_encode()
        self.lang = self.langs.indices.to_numpy()[np.searchsorted(ends_of_text, self.starts, "right")]
        # Mixed once more than words are, so that "en" in Spanish text is not taken for "es" in English text.
        salts = tx.mix(np.array([hash_text(x) for x in self.langs.dictionary.to_pylist()], np.uint64))
        self.hashes = tx.mix(tx.word_hashes(self.raw, self.starts, self.ends) ^ salts[self.lang])
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[self.raw])])
        #: Whether each word's piece goes on with the next word.
        self.goes_on = np.append(breaks[self.ends[:-1]] == breaks[self.starts[1:]], False)[:len(self.starts)]

    def phrases(self, longest: int, chosen: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For 1, 2 ... words: size, first words, hashes and cells of the phrases inside pieces.

        Only phrases for which ``chosen(size, places, cells)`` is true are returned and made longer.
        """
        places, hashes = np.arange(len(self.starts)), np.zeros(len(self.starts), np.uint64)
        for size in range(1, longest + 1):
            hashes = tx.mix(hashes + self.hashes[places + size - 1] + np.uint64(size))
            cells = cells_of(hashes)
            keep = chosen(size, places, cells)
            places, hashes = places[keep], hashes[keep]
            yield size, places, hashes, cells[keep]
            go_on = self.goes_on[places + size - 1]
            places, hashes = places[go_on], hashes[go_on]


def hash_text(value: str) -> int:
    raw = np.frombuffer(value.encode(), np.uint8)
    return int(tx.word_hashes(raw, np.array([0]), np.array([len(raw)]))[0])


def _slices(b: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch, of about ``SLICE_BYTES`` at once (a longer text comes alone)."""
    sizes = np.cumsum([0 if t is None else len(t) for t in tx.texts(b.column("text"))])
    cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=0)) if len(sizes) else []
    for low, high in zip([0, *cuts], [*cuts, b.num_rows], strict=True):
        if high > low:
            yield Words(b.slice(low, high - low))


class FullCells:
    """The cells in which phrases may be frequent, as bits."""

    def __init__(self, counts: np.ndarray, least: int):
        self.bits = np.packbits(counts >= least)

    def hold(self, cells: np.ndarray) -> np.ndarray:
        return (self.bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)


def _pair_cells(words: Words) -> np.ndarray:
    """Cells of all words and pairs."""
    return np.concatenate([cells for *_, cells in words.phrases(2, lambda size, places, cells: slice(None))])


def _longer_cells(words: Words, full: FullCells, longest: int) -> np.ndarray:
    """Cells of the phrases of 3 words or more whose pairs are all in full cells."""
    frequent = np.zeros(len(words.starts), bool)
    for size, places, _, cells in words.phrases(2, lambda size, places, cells: full.hold(cells)):
        frequent[places] = size == 2
    last_pair = lambda size, places, cells: frequent[places + max(size - 2, 0)]
    return np.concatenate([cells[:0 if size < 3 else None] for size, *_, cells in words.phrases(longest, last_pair)])


def _emit_paths(full: tuple[FullCells, FullCells], longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from (_paths(words, full, longest) for words in _slices(b) if len(words.starts))
    return run


def _paths(words: Words, full: tuple[FullCells, FullCells], longest: int) -> pa.RecordBatch:
    count = len(words.starts)
    # Words that begin no frequent phrase count for their language only.
    size, edge = np.zeros(count, np.int64), words.lang.astype(np.uint64)
    for length, places, hashes, _ in words.phrases(longest, lambda k, places, cells: full[k > 2].hold(cells)):
        size[places], edge[places] = length, hashes
    _, first, kind, n = np.unique(edge, return_index=True, return_inverse=True, return_counts=True)
    # Edges follow one another on an unbranched path if all their occurrences do. Only its last ones may be short.
    whole = (size[:-1] == longest) & (size[1:] == longest)
    joined = np.flatnonzero(words.goes_on[:-1] & (size[1:] > 0) & (whole | (size[1:] == size[:-1] - 1)))
    links, times = np.unique(kind[joined] * np.int64(len(n)) + kind[joined + 1], return_counts=True)
    a, b = links // len(n), links % len(n)
    alone = (times == n[a]) & (times == n[b]) & (a != b)
    onward, inner = np.zeros(len(n), bool), np.zeros(len(n), bool)
    onward[a[alone]], inner[b[alone]] = True, True
    heads = np.flatnonzero(~inner)
    ends = np.flatnonzero(~onward[kind])  # a path from its first word runs to the next edge that does not go on
    start = first[heads]
    last = ends[np.searchsorted(ends, start)]
    blank = size[start] == 0
    path = tx.pieces(words.raw, np.where(blank, 0, words.starts[start]),
                     np.where(blank, 0, words.ends[last + np.maximum(size[last], 1) - 1]))
    return tx.batch(_PATHS, words.langs.dictionary.take(pa.array(words.lang[start])), path,
                   (last - start + 1).astype(np.int32), n[heads])


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """``lang``, ``phrase`` (words joined by spaces), ``size`` in words and ``n`` of every phrase found ``least`` times.

    The phrase of size 0 counts all words of its language.
    """
    if not 0 < least < 256:
        raise ValueError("least must be between 1 and 255")
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    pairs = FullCells(count_cells(docs, lambda b: map(_pair_cells, _slices(b)), least), least)
    longer = FullCells(count_cells(docs, lambda b: (_longer_cells(w, pairs, longest) for w in _slices(b)), least), least)
    paths = docs.mapInArrow(_emit_paths((pairs, longer), longest), "lang string, path string, edges int, n long")
    part = lambda text, start, size: F.array_join(F.slice(F.split(text, " "), start, size), " ")
    edges = (paths.withColumn("at", F.explode(F.sequence(F.lit(1), "edges")))
             .groupBy("lang", part("path", F.col("at"), F.lit(longest)).alias("edge")).agg(F.sum("n").alias("n")))
    words = F.when(F.col("edge") == "", 0).otherwise(F.size(F.split("edge", " ")))
    return (edges.withColumn("size", F.explode(F.sequence(F.lit(0), words)))
            .groupBy("lang", part("edge", F.lit(1), F.col("size")).alias("phrase"), "size")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0)))


def mine(docs: DataFrame, longest: int = 4, least: int = 30, inside_percent: int = 80, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang; a null lang is ``und`` and a null text is empty.
    Words are what spaces and tabs separate within pieces between ``.,;:!?`` and line
    ends, A-Z as a-z. A phrase of 2 to ``longest`` words occurs ``a`` times, at
    least ``least``. Of its cuts into two parts that occur l and r times, the one
    with the lowest 2000000 * a / (l + r), rounded down, counts, the earliest among
    equals. Phrases inside a longer one that occurs at least ``inside_percent`` as
    often are dropped. Equal scores are ordered by ``a``, then by the phrase's bytes.
    Repeated rows count each time, and empty tables give no phrases.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = phrase_counts(docs, longest, least).checkpoint()
    of = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_phrase"), F.col("n").alias(name))
    found = counts.where("size > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cut = F.col("cut")
    cuts = (found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumns({"l_phrase": part(F.lit(1), cut), "r_phrase": part(cut + 1, F.col("size") - cut)})
            .join(of("l"), ["lang", "l_phrase"]).join(of("r"), ["lang", "r_phrase"])
            .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    inner = F.explode(F.sequence(F.lit(2), F.col("size") - 1))
    longer = (found.where("size > 2").withColumn("inner", inner)
              .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)))
              .groupBy("lang", part(F.col("at"), F.col("inner")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.expr(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {inside_percent}")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = counts.where("size = 0").select("lang", F.col("n").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
