"""Group spelling variants: words one edit apart, found with k-d trees over their letter counts.

One inserted, deleted or replaced letter leaves one half of a word as it is and
changes the letter counts of the other by at most two in all. The distinct words
of each length therefore lie in two spaces, one for each half that may be kept,
and k-d trees over the letter counts of both halves split these into cells. A
word is looked up in the cells of its own length within distance two and in those
of the next length within distance one, so every length pair is searched once.
Trees split by the kept half as long as they can. Its counts must agree, so a word
seldom reaches a second cell, however many words and cells there are.

Each cell is one unit of work: its words form a k-d tree of their own, whose boxes
prune the search, and the order of letters is verified for the words that remain.

The upper tree is built from a bounded sample of words. It only decides where a
word is compared; all words are, and the sample never changes the result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx
from ledgerlens.session import ensure_checkpoint_dir

#: Letters are counted by their code modulo this; letters that share a count only weaken the pruning.
LETTERS = 32
#: Words compared at a leaf, and comparisons held in memory at once.
LEAF, CHUNK = 128, 1 << 20
#: Rows placed or searched at once, as each walk through a tree has a cost of its own.
ROWS = 200_000
SLICE_BYTES = 4 << 20
_COUNTED = pa.schema([("word", pa.string()), ("n", pa.int64())])
_PLACED = pa.schema([("length", pa.int32()), ("kept", pa.int32()), ("cell", pa.int32()), ("kind", pa.int32()),
                     ("word", pa.string()), ("n", pa.int64())])
_PAIRS = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
#: How a word takes part in a cell: it lies there, or is looked up from another cell or from the length below.
OWN, SAME_LENGTH, SHORTER = 0, 1, 2
#: Which half of a word an edit leaves as it is.
FIRST, LAST = 0, 1


def _count(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            waiting, size = [], 0
            for i, raw in enumerate(tx.texts(b.column("text"))):
                if raw is not None:
                    waiting += [raw, np.array([32], np.uint8)]
                    size += len(raw)
                if waiting and (size > SLICE_BYTES or i == b.num_rows - 1):
                    yield _distinct(np.concatenate(waiting), shortest)
                    waiting, size = [], 0
    return run


def only_letters(raw: np.ndarray) -> np.ndarray:
    """A text's bytes with A-Z as a-z and a space for each byte that is not of a-z or U+00C0 to U+00FF."""
    accented = raw == 0xC3  # the first of two bytes
    letter = accented | np.concatenate([[False], accented[:-1]])
    raw = tx.LOWER[raw]
    return np.where(letter | ((raw >= 97) & (raw <= 122)), raw, np.uint8(32))


def _distinct(raw: np.ndarray, shortest: int) -> pa.RecordBatch:
    raw = only_letters(raw)
    starts, ends = tx.word_spans(raw)
    doubled = np.concatenate([[0], np.cumsum(raw == 0xC3)])
    long = ends - starts - (doubled[ends] - doubled[starts]) >= shortest
    starts, ends = starts[long], ends[long]
    _, at, n = np.unique(tx.word_hashes(raw, starts, ends), return_index=True, return_counts=True)
    return tx.batch(_COUNTED, tx.pieces(raw, starts[at], ends[at]), n)


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n`` for the words of at least ``shortest`` letters that ``docs`` (text) holds ``least`` times.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF; A-Z count as a-z.
    """
    return (docs.select("text").mapInArrow(_count(shortest), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


class Words:
    """Words of one length: their codes, and the letter counts of a kept half and of the rest in 64 bits each.

    The halves are those of words of length ``whole``, which may be one letter
    longer. A letter has one bit for being there and one for being there twice.
    Between words, no more of these bits differ than letter counts do.
    """

    def __init__(self, words: list[str], length: int, whole: int, kept: int):
        self.codes = np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length)
        cut = whole // 2 if kept == FIRST else length - (whole - whole // 2)
        halves = [self.codes[:, :cut], self.codes[:, cut:]]
        self.counts = np.stack([_letter_counts(half) for half in (halves if kept == FIRST else halves[::-1])], axis=1)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(codes), LETTERS), np.uint8)
    rows = np.arange(len(codes))
    for letters in codes.T:
        at = rows, letters % LETTERS
        counts[at] = np.minimum(counts[at] + 1, 2)
    once, twice = (np.packbits(counts >= k, axis=1).view(np.uint32)[:, 0].astype(np.uint64) for k in (1, 2))
    return once | twice << np.uint64(LETTERS)


class KdTree:
    """Letter counts split again and again by the count that halves them most evenly.

    Counts of the kept half come first, while one of them splits off a
    sixteenth. A node's box is kept as the bits that all its points share and
    those that any has. With ``open_boxes`` these follow from the splits alone, so
    the leaves divide the whole space and any later point lies in exactly one.
    """

    def __init__(self, points: np.ndarray, leaf: int, open_boxes: bool = False):
        self.leaves: list[np.ndarray] = []
        self.nodes: list[tuple[np.ndarray, np.ndarray, int, int]] = []  # in all, in any, right child, leaf number
        waiting = [(np.arange(len(points)), np.zeros(2, np.uint64), ~np.zeros(2, np.uint64), -1)]
        while waiting:
            rows, in_all, in_any, parent = waiting.pop()
            number = len(self.nodes)
            if parent >= 0:
                self.nodes[parent] = (*self.nodes[parent][:2], number, -1)
            here = points[rows]
            if not open_boxes and len(rows):
                in_all, in_any = np.bitwise_and.reduce(here), np.bitwise_or.reduce(here)
            right = np.zeros(len(rows), bool)
            if len(rows) > leaf:
                split = _most_even(here)
                right = (here & split).any(axis=1)
            if right.all() or not right.any():
                self.nodes.append((in_all, in_any, 0, len(self.leaves)))
                self.leaves.append(rows)
            else:
                self.nodes.append((in_all, in_any, 0, -1))
                waiting += [(rows[right], in_all | split, in_any, number), (rows[~right], in_all, in_any & ~split, -1)]

    def reach(self, points: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``points`` that its box may hold once the rest changes by ``distance``."""
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            number, rows = waiting.pop()
            in_all, in_any, right, leaf = self.nodes[number]
            for half, most in enumerate((0, distance)):
                here = points[rows, half]
                rows = rows[np.bitwise_count((in_all[half] & ~here) | (here & ~in_any[half])) <= most]
            if not len(rows):
                continue
            if leaf >= 0:
                yield leaf, rows
            else:
                waiting += [(right, rows), (number + 1, rows)]


def _most_even(points: np.ndarray) -> np.ndarray:
    """The bit to split points by."""
    bits = np.unpackbits(np.ascontiguousarray(points).view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    smaller = np.minimum(bits, len(points) - bits).reshape(2, 64)
    half = 0 if smaller[0].max() * 16 >= len(points) else smaller.max(axis=1).argmax()
    split = np.zeros(2, np.uint64)
    split[half] = np.uint64(1) << np.uint64(smaller[half].argmax())
    return split


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` is the same row of ``a`` with one letter replaced, or inserted if ``b`` is longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    # The letters before some place agree as they stand, and those from there on agree shifted by one.
    ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= a.shape[1]


def _larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``ROWS``."""
    waiting, size = [], 0
    for b in batches:
        waiting.append(b)
        size += b.num_rows
        if size >= ROWS:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, size = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _place(trees: dict[tuple[int, int], KdTree]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = KdTree(np.zeros((0, 2), np.uint64), 1, open_boxes=True)
        for b in _larger(batches):
            lengths, found = b.column("length").to_numpy(), []
            for length, kept in itertools.product(map(int, np.unique(lengths)), (FIRST, LAST)):
                rows = np.flatnonzero(lengths == length)
                words = b.column("word").take(pa.array(rows)).to_pylist()
                counts = Words(words, length, length, kept).counts
                own = np.zeros(len(words), np.int32)
                tree = trees.get((length, kept), whole)
                for cell, here in tree.reach(counts, 0):
                    own[here] = cell
                    found.append((length, kept, cell, OWN, rows[here]))
                # Of two words in different cells of one length, the one in the later cell is looked up.
                found += [(length, kept, cell, SAME_LENGTH, rows[here[own[here] > cell]])
                          for cell, here in tree.reach(counts, 2)]
                counts = Words(words, length, length + 1, kept).counts
                found += [(length + 1, kept, cell, SHORTER, rows[here])
                          for cell, here in trees.get((length + 1, kept), whole).reach(counts, 1)]
            if found:
                *keys, rows = zip(*found, strict=True)
                keys = np.repeat(np.array(keys, np.int32), [len(r) for r in rows], axis=1)
                rows = pa.array(np.concatenate(rows))
                yield tx.batch(_PLACED, *keys, b.column("word").take(rows), b.column("n").take(rows))
    return run


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words, both ways round; rows come sorted by cell, its own words first."""
    at, parts, cell_words = None, [], None
    for b in _larger(batches):
        keys = np.stack([b.column(c).to_numpy() for c in ("length", "kept", "cell", "kind")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for low, high in zip([0, *cuts], [*cuts, b.num_rows], strict=True):
            if high == low:
                continue
            length, kept, cell, kind = map(int, keys[:, low])
            rows = b.slice(low, high - low)
            if (length, kept, cell) != at:
                if parts:
                    yield from _own_pairs(*_index(parts, *at[:2]), at[1])
                at, parts, cell_words = (length, kept, cell), [], None
            if kind == OWN:
                parts.append(rows)
                continue
            if parts:
                cell_words, parts = _index(parts, length, kept), []
                yield from _own_pairs(*cell_words, kept)
            if cell_words is None:
                continue  # no word of that length lies here
            asked = Words(rows.column("word").to_pylist(), length - (kind == SHORTER), length, kept)
            yield from _pairs(*cell_words, asked, rows, kept, 1 if kind == SHORTER else 2)
    if parts:
        yield from _own_pairs(*_index(parts, *at[:2]), at[1])


def _index(parts: list[pa.RecordBatch], length: int, kept: int) -> tuple[KdTree, Words, pa.Table]:
    own = pa.Table.from_batches(parts).combine_chunks()
    points = Words(own.column("word").to_pylist(), length, length, kept)
    return KdTree(points.counts, LEAF), points, own


def _own_pairs(tree: KdTree, points: Words, own: pa.Table, kept: int) -> Iterator[pa.RecordBatch]:
    return _pairs(tree, points, own, points, own, kept, 2, within=True)


def _pairs(tree: KdTree, points: Words, own: pa.Table, asked: Words, rows: pa.Table | pa.RecordBatch, kept: int,
           distance: int, within: bool = False) -> Iterator[pa.RecordBatch]:
    left, right = [], []
    half = points.codes.shape[1] // 2
    for leaf, near in tree.reach(asked.counts, distance):
        here = tree.leaves[leaf]
        for part in np.array_split(near, 1 + len(near) * len(here) // CHUNK):
            i, j = np.nonzero(asked.counts[part, 0][:, None] == points.counts[here, 0])
            i, j = part[i], here[j]
            close = np.bitwise_count(asked.counts[i, 1] ^ points.counts[j, 1]) <= distance
            if within:
                close &= i < j
            left.append(i[close])
            right.append(j[close])
    if left:
        i, j = np.concatenate(left), np.concatenate(right)
        good = np.concatenate([_keeps(asked.codes[i[k:k + CHUNK]], points.codes[j[k:k + CHUNK]], half, kept)
                               for k in range(0, max(len(i), 1), CHUNK)])
        i, j = pa.array(i[good]), pa.array(j[good])
        a, b = (pa.table({c: t.column(c) for c in ("word", "n")}).take(k).combine_chunks().to_batches()
                for t, k in ((pa.table(rows.columns, rows.schema.names), i), (own, j)))
        for x, y in zip(a, b, strict=True):
            yield tx.batch(_PAIRS, x.column("word"), y.column("word"), y.column("n"))
            yield tx.batch(_PAIRS, y.column("word"), x.column("word"), x.column("n"))


def _keeps(a: np.ndarray, b: np.ndarray, half: int, kept: int) -> np.ndarray:
    """Whether one edit leads from a to b and is to be found by this half; if both halves may be kept, by the first."""
    return one_edit(a, b) & ((a[:, :half] == b[:, :half]).all(axis=1) == (kept == FIRST))


def near_words(words: DataFrame, cell_rows: int = 20_000, sample_words: int = 200_000) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of distinct ``words`` (word, n) one edit apart, both ways round."""
    words = words.select("word", "n", F.length("word").alias("length"))
    total = words.count()
    share = min(1.0, sample_words / max(total, 1))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).toArrow().to_pandas()
    trees = {(int(length), kept): KdTree(Words(list(part["word"]), int(length), int(length), kept).counts,
                                         max(1, int(cell_rows * share)), True)
             for length, part in sample.groupby("length") for kept in (FIRST, LAST)}
    cells = sum(len(tree.leaves) for tree in trees.values())
    return (words.mapInArrow(_place(trees), "length int, kept int, cell int, kind int, word string, n long")
            .repartition(max(cells, 1), "length", "kept", "cell").sortWithinPartitions("length", "kept", "cell", "kind")
            .mapInArrow(_search, "word string, near string, near_n long"))


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """For each of the distinct ``words`` (word, n): form, root, n, n_near and form_n.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    The most frequent of these is the word's ``form`` if it occurs at least
    ``times`` (two or more) as often; of equally frequent ones the smallest counts.
    ``root`` is where forms lead, the word itself if it has none. Words without
    a form have null in ``form`` and ``form_n``; no words give no rows.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")))
    known = (words.join(best, "word", "left").withColumn("form_n", -F.col("best.minus"))
             .withColumn("form_n", F.when(F.col("form_n") >= times * F.col("n"), F.col("form_n")))
             .select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n").checkpoint())
    # Each round doubles how far a word looks ahead. Counts double at each step, so 6 rounds pass any chain.
    leads = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(6):
        onward = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        leads = leads.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                          F.col("next").isNotNull().alias("moved")).checkpoint()
        if leads.where("moved").isEmpty():
            break
        leads = leads.drop("moved")
    return (known.join(leads.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
