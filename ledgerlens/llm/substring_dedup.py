"""Repeated passages: remove every long run of words that an earlier document already has.

The suffixes of all documents (one per word, cut after ``length`` words) form
a suffix tree whose nodes of full depth are the passages found more than
once. The tree is never built whole:

1. Each suffix belongs to the group of its rarest-looking short prefix part:
   the smallest ``prefix``-word fingerprint within its first ``length``
   words. Equal suffixes always meet, and neighbouring suffixes mostly share
   a group, so they travel as one slice of word fingerprints.
2. Groups that lie within one document cannot repeat across documents and are
   dropped before any text is cut up.
3. A group too large for one task's memory gets prefixes as long as its
   suffixes, so every leaf is a group of its own. The smallest document of a
   leaf is a partial aggregate, and no task receives all copies of a passage.
4. Every other group's subtree is built in sorted order with the shared length
   of neighbours. Nodes that reach ``length`` words are repeats; the smallest
   document below such a node keeps its words.

Rows arrive sorted by document, so a task holds only suffixes it has not seen
before, not the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx
from ledgerlens.operators.skew import salted_join
from ledgerlens.session import ensure_checkpoint_dir

_RUNS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("prefix", pa.int64()),
                   ("start", pa.int32()), ("suffixes", pa.int32())])
_SLICES = pa.schema([("prefix", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()),
                     ("start", pa.int32()), ("words", pa.binary())])
_LEAVES = pa.schema([("leaf", pa.int64()), ("check", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()),
                     ("start", pa.int32())])
_REPEATS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def _words(raw: np.ndarray | None) -> np.ndarray:
    return np.zeros(0, np.uint64) if raw is None else tx.word_hashes(raw, *tx.word_spans(raw))


def suffix_runs(words: np.ndarray, length: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, first suffix and number of suffixes for each run of neighbours in one group."""
    grams = tx.gram_hashes(words, prefix)
    width = length - prefix + 1  # short prefixes within one suffix
    if len(grams) < width:
        return grams[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, span = grams, 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if span < width:
        low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    return low[starts], starts, np.diff(np.append(starts, len(low)))


def _emit_runs(length: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, found = [], []
            for i, raw in enumerate(tx.texts(b.column("text"))):
                found.append(suffix_runs(_words(raw), length, prefix))
                rows.append(np.full(len(found[-1][0]), i))
            if rows:
                at = pa.array(np.concatenate(rows))
                low, starts, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
                yield tx.batch(_RUNS, b.column("doc_id").take(at), b.column("text_key").take(at),
                               tx.signed(low), starts.astype(np.int32), sizes.astype(np.int32))
    return run


def _cut_slices(length: int):
    """Slices of 32-bit word fingerprints for the runs listed beside each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, raw in enumerate(tx.texts(b.column("text"))):
                short = (_words(raw) >> np.uint64(32)).astype("<u4")
                runs = b.column("runs")[i].as_py()
                n = len(runs)
                yield tx.batch(_SLICES, [r["prefix"] for r in runs],
                               pa.array([b.column("doc_id")[i].as_py()] * n, pa.int64()),
                               [b.column("text_key")[i].as_py()] * n, [r["start"] for r in runs],
                               [short[r["start"]:r["start"] + r["suffixes"] + length - 1].tobytes() for r in runs])
    return run


def _cut_leaves(length: int):
    """Two fingerprints of every whole suffix in the runs listed beside each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, raw in enumerate(tx.texts(b.column("text"))):
                words = _words(raw)
                at = np.concatenate([np.arange(r["start"], r["start"] + r["suffixes"]) for r in b.column("runs")[i].as_py()])
                of = pa.array(np.full(len(at), i))
                yield tx.batch(_LEAVES, tx.signed(tx.gram_hashes(words, length)[at]),
                               tx.signed(tx.gram_hashes(tx.mix(words), length)[at]), b.column("doc_id").take(of),
                               b.column("text_key").take(of), at.astype(np.int32))
    return run


def deep_nodes(suffixes: np.ndarray) -> np.ndarray:
    """Number of the full-depth node above each suffix (rows of equally many words).

    Suffixes are sorted; where two neighbours share all words they hang below
    one node, elsewhere a new one begins.
    """
    rows = np.ascontiguousarray(suffixes)
    order = np.argsort(rows.view(np.dtype((np.void, rows.shape[1] * rows.itemsize))).ravel(), kind="stable")
    shared = (rows[order[1:]] == rows[order[:-1]]).all(axis=1)
    node = np.empty(len(rows), np.int64)
    node[order] = np.cumsum(np.concatenate([[0], ~shared]))
    return node


def _build_subtrees(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for b in batches:
            table = pa.Table.from_batches([b])
            old = len(kept) if kept is not None else 0
            rows = (pa.concat_tables([kept, table]) if old else table).combine_chunks()
            if not len(rows):
                continue
            prefix, docs = (rows.column(c).to_numpy() for c in ("prefix", "doc_id"))
            slices = [np.frombuffer(x, "<u4") for x in rows.column("words").to_pylist()]
            counts = np.array([len(s) - length + 1 for s in slices])
            owner = np.repeat(np.arange(len(slices)), counts)
            node = deep_nodes(np.concatenate([np.lib.stride_tricks.sliding_window_view(s, length) for s in slices]))
            first = np.full(node.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, node, docs[owner])
            repeated = docs[owner] > first[node]
            # Neighbouring repeated suffixes of a slice make one passage.
            inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            new = repeated & (owner >= old)
            before = np.concatenate([[False], new[:-1]]) & (inner > 0)
            after = np.concatenate([new[1:], [False]]) & (np.append(inner[1:], 0) > 0)
            begin, end = np.flatnonzero(new & ~before), np.flatnonzero(new & ~after)
            start = rows.column("start").to_numpy()
            of = pa.array(owner[begin])
            yield tx.batch(_REPEATS, rows.column("doc_id").take(of).combine_chunks(),
                           rows.column("text_key").take(of).combine_chunks(),
                           (start[owner[begin]] + inner[begin]).astype(np.int32),
                           (start[owner[end]] + inner[end] + length).astype(np.int32))
            # Only suffixes without a smaller document can matter to the group's later rows.
            fresh = np.zeros(len(slices), bool)
            fresh[owner[~repeated]] = True
            kept = rows.filter(pa.array(fresh & (prefix == prefix[-1])))
    return run


def repeated_passages(texts: DataFrame, length: int = 50, prefix: int = 10, group_rows: int = 20_000) -> DataFrame:
    """Word ranges (start, end) of ``texts`` (doc_id, text_key, text) that a smaller doc_id also has."""
    ensure_checkpoint_dir(texts.sparkSession)
    runs = (texts.mapInArrow(_emit_runs(length, prefix),
                             "doc_id long, text_key long, prefix long, start int, suffixes int"))
    groups = (runs.groupBy("prefix").agg(F.count("*").alias("rows"), F.min("doc_id").alias("low"),
                                         F.max("doc_id").alias("high"))
              .where("low < high").select("prefix", (F.col("rows") > group_rows).alias("large")).checkpoint())

    def with_runs(chosen: DataFrame) -> DataFrame:
        wanted = (runs.join(chosen.select("prefix"), "prefix").groupBy("doc_id", "text_key")
                  .agg(F.collect_set(F.struct("prefix", "start", "suffixes")).alias("runs")))
        return texts.join(wanted, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "runs")

    slices = with_runs(groups.where("not large")).mapInArrow(
        _cut_slices(length), "prefix long, doc_id long, text_key long, start int, words binary")
    repeats = (slices.repartition("prefix").sortWithinPartitions("prefix", "doc_id")
               .mapInArrow(_build_subtrees(length), "doc_id long, text_key long, start int, end int"))
    large = groups.where("large")
    if large.isEmpty():
        return repeats
    leaves = with_runs(large).mapInArrow(
        _cut_leaves(length), "leaf long, check long, doc_id long, text_key long, start int").checkpoint()
    first = (leaves.groupBy("leaf", F.col("check").alias("of_check"))
             .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").drop("high"))
    return repeats.unionByName(salted_join(leaves, first, "leaf").where("check = of_check and doc_id > low")
                               .select("doc_id", "text_key", "start", (F.col("start") + length).alias("end")))


def cut_words(raw: np.ndarray, ranges: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the words in ``ranges``, its number of words, and how many went."""
    starts, ends = tx.word_spans(raw)
    gone = np.zeros(len(starts) + 1, np.int64)
    for a, b in ranges:
        gone[a] += 1
        gone[b] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    if not gone.any():
        return raw.tobytes(), len(starts), 0
    # A word goes with the white space behind it, so what stays keeps its own separators.
    keep = np.ones(len(raw) + 1, np.int8)
    until = np.append(starts[1:], len(raw))
    change = np.zeros(len(raw) + 1, np.int64)
    change[starts[gone]] += 1
    np.add.at(change, until[gone], -1)
    keep = np.cumsum(change)[:len(raw)] == 0
    return raw[keep].tobytes(), len(starts), int(gone.sum())


def _remove(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out, words, removed = [], [], []
            for raw, ranges in zip(tx.texts(b.column("text")), b.column("ranges").to_pylist(), strict=True):
                text, n, gone = (None, 0, 0) if raw is None else cut_words(
                    raw, [(r["start"], r["end"]) for r in ranges or ()])
                out.append(text)
                words.append(n)
                removed.append(gone)
            yield tx.batch(schema, b.column("others"), pa.array(out, pa.binary()).cast(pa.string()), words, removed)
    return run


def remove_repeats(docs: DataFrame, length: int = 50, **sizes) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut from ``text``.

    A word goes if it lies in a run of ``length`` words that also occurs in a
    document with a smaller ``doc_id``; runs are judged on the texts as given.
    ``n_words`` (before) and ``n_removed`` are added, replacing columns of
    those names. Null texts and rows without an id stay as they are; rows that
    repeat an id are judged each by its own text, and never against each other.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text",
                        F.struct(*others).alias("others"))
    ranges = (repeated_passages(keyed.select("doc_id", "text_key", "text"), length, **sizes)
              .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges")))
    joined = keyed.join(ranges, ["doc_id", "text_key"], "left").select("others", "text", "ranges")
    shape = joined.select("others", "text", F.lit(0).cast("long").alias("n_words"),
                          F.lit(0).cast("long").alias("n_removed")).schema
    result = joined.mapInArrow(_remove(to_arrow_schema(shape)), shape)
    order = [*docs.columns, *(c for c in ("n_words", "n_removed") if c not in docs.columns)]
    return result.select(*(F.col(c) if c in ("text", "n_words", "n_removed") else F.col("others")[c].alias(c)
                           for c in order))
