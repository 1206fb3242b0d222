"""Near-duplicate join: all pairs of documents whose word n-gram sets have a high Jaccard similarity.

The join is exact. Two sets of similarity t or more must share a shingle among
the first ``size - ceil(t * size) + 1`` of each, in any order common to all
documents. The order is by how many documents hold a shingle, counted over all
of them in hashed cells, so documents meet at the rarest shingles they share.

1. Documents with equal sets form one class; its smallest id stands for it.
2. Classes that share a leading shingle meet in a tile, sorted by set size.
   Only sizes within the allowed ratio are compared, by 256-bit signatures
   that hold each set's hashed parity: the bits in which two differ cannot
   outnumber the shingles in which the sets differ, which bounds the overlap
   from above.
3. First, each class meets only its closest smaller partner over all tiles; the
   links verified there join most copies. Then all remaining pairs of
   different components are compared. No pair is lost, and a group of
   thousands of copies does not produce its millions of pairs.
4. Pairs that pass are compared once more by signatures as wide as their sets,
   and what is left is verified by intersecting the sorted shingle arrays.

A shingle shared by many classes is split into blocks, and every two blocks
meet in a tile of their own, so no task receives an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx
from ledgerlens.llm.cells import cells_of, count_cells
from ledgerlens.operators.graph import connected_components
from ledgerlens.session import ensure_checkpoint_dir

#: Bytes of the signature that travels with every tile row.
NARROW = 32
_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()),
                   ("set_check", pa.int64()), ("signature", pa.binary()), ("wide", pa.binary()),
                   ("leading", pa.list_(pa.int64()))])
_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("apart", pa.int32())])
#: At most this many ids (8 bytes each) are sent to all tasks; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def shingles(raw: np.ndarray | None, n: int) -> np.ndarray:
    """Sorted distinct shingles of a text, with A-Z as a-z."""
    if raw is None:
        return np.zeros(0, np.uint64)
    raw = tx.LOWER[raw]
    return tx.shingle_set(tx.word_hashes(raw, *tx.word_spans(raw)), n)


def signature(found: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it; at least as many bits as shingles."""
    bits = 8 * NARROW
    while bits < len(found):
        bits *= 2
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def fold(marks: np.ndarray, size: int) -> np.ndarray:
    """The same signature with fewer bytes."""
    while len(marks) > size:
        marks = marks[:len(marks) // 2] ^ marks[len(marks) // 2:]
    return marks


def may_link(size_a: np.ndarray, size_b: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets that differ in at least ``differ`` shingles can still be similar enough."""
    both = size_a + size_b
    return (100 + percent) * (both - differ) >= 2 * percent * both


def _sets(n: int, percent: int, counts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, keys, checks, marks, wide, leading = [], [], [], [], [], []
            for raw in tx.texts(b.column("text")):
                found = shingles(raw, n)
                size = len(found)
                ordered = found[np.argsort(counts[cells_of(found)], kind="stable")]
                leading.append(tx.signed(ordered[:size + (-percent * size // 100) + 1 if size else 0]))
                sizes.append(size)
                keys.append(tx.mix(found).sum(dtype=np.uint64))
                checks.append(tx.mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                wide.append(signature(found))
                marks.append(fold(wide[-1], NARROW).tobytes())
            yield tx.batch(_SETS, b.column("doc_id"), sizes, np.array(keys, np.uint64).view(np.int64),
                           np.array(checks, np.uint64).view(np.int64), marks, [w.tobytes() for w in wide],
                           tx.lists(leading, pa.int64()))
    return run


def _shingle_cells(n: int):
    def run(b: pa.RecordBatch) -> Iterator[np.ndarray]:
        for rows in (b.slice(i, 500) for i in range(0, b.num_rows, 500)):
            yield np.concatenate([cells_of(shingles(raw, n)) for raw in tx.texts(rows.column("text"))])
    return run


def _compare(percent: int, nearest_only: bool):
    """Pairs of one tile that may be similar enough; input is sorted by tile and size."""
    def tile_pairs(t: pa.Table) -> pa.RecordBatch:
        node, size, label, block, place = (t.column(c).to_numpy() for c in
                                           ("node", "n_shingles", "component", "block", "place"))
        tile = np.stack([t.column(c).to_numpy() for c in ("shingle", "low", "high")])
        marks = np.frombuffer(b"".join(t.column("signature").to_pylist()), np.uint64).reshape(-1, NARROW // 8)
        left, right, apart = [], [], []
        i, step = np.arange(len(node)), 1
        while len(i := i[i + step < len(node)]):
            j = i + step
            # Sorted by size: once a partner is too large, so are all that follow.
            near = (tile[:, i] == tile[:, j]).all(axis=0) & (100 * size[i] >= percent * size[j])
            i, j = i[near], j[near]
            ask = (label[i] != label[j]) & ((tile[1, i] == tile[2, i]) | (block[i] != block[j]))
            a, b = i[ask], j[ask]
            differ = np.bitwise_count(marks[a] ^ marks[b]).sum(axis=1, dtype=np.int64)
            # Similar sets also meet at the first shingle they share, and there nothing before it is shared.
            rest = np.minimum(size[a] - place[a], size[b] - place[b])
            ok = (may_link(size[a], size[b], differ, percent)
                  & ((100 + percent) * rest >= percent * (size[a] + size[b])))
            left.append(a[ok])
            right.append(b[ok])
            apart.append(differ[ok])
            step += 1
        a, b, differ = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right, apart))
        a, b = np.minimum(node[a], node[b]), np.maximum(node[a], node[b])
        if nearest_only and len(a):
            order = np.lexsort((a, differ, b))
            order = order[np.concatenate([[True], b[order][1:] != b[order][:-1]])]
            a, b, differ = a[order], b[order], differ[order]
        elif len(a):
            pairs, at = np.unique(np.stack([a, b], axis=1), axis=0, return_index=True)
            a, b, differ = pairs[:, 0], pairs[:, 1], differ[at]
        return tx.batch(_PAIRS, a, b, differ.astype(np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for b in batches:
            rows = pa.Table.from_batches([b])
            rows = (pa.concat_tables([rest, rows]) if rest is not None else rows).combine_chunks()
            if not len(rows):
                continue
            ends = np.stack([rows.column(c).to_numpy() for c in ("shingle", "low", "high")])
            whole = int(np.argmax((ends == ends[:, -1:]).all(axis=0)))  # the last tile may go on
            if whole:
                yield tile_pairs(rows.slice(0, whole).combine_chunks())
            rest = rows.slice(whole)
        if rest is not None:
            yield tile_pairs(rest.combine_chunks())
    return run


def _verify(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        for b in batches:
            good = []
            for x, y in zip(tx.texts(b.column("text_a")), tx.texts(b.column("text_b")), strict=True):
                x, y = shingles(x, n), shingles(y, n)
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            ok = pa.array(good, pa.bool_())
            yield tx.batch(schema, b.column("a").filter(ok), b.column("b").filter(ok))
    return run


def _compare_wide(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            differ = []
            for x, y in zip(b.column("wide_a").to_pylist(), b.column("wide_b").to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                size = min(len(x), len(y))
                differ.append(int(np.bitwise_count(fold(x, size) ^ fold(y, size)).sum()))
            ok = pa.array(may_link(*(b.column(c).to_numpy() for c in ("size_a", "size_b")), np.array(differ, np.int64),
                                   percent))
            yield b.select(["a", "b"]).filter(ok)
    return run


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose texts really are similar enough."""
    marks = lambda c: nodes.select(F.col("doc_id").alias(c), F.col("wide").alias(f"wide_{c}"),
                                   F.col("n_shingles").alias(f"size_{c}"))
    pairs = (pairs.join(marks("a"), "a").join(marks("b"), "b").mapInArrow(_compare_wide(percent), "a long, b long")
             .checkpoint())
    ids = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    few = ids.count() <= BROADCAST_IDS
    texts = docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_verify(n, percent), "a long, b long")


def duplicate_classes(docs: DataFrame, n: int = 5, percent: int = 80, block_rows: int = 4_096) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents link when ``100 * shared >= percent * united`` over their sets of
    distinct ``n``-word shingles; ``component_id`` is the smallest id reachable
    by links. Texts with fewer than ``n`` words are one shingle; null and empty
    texts have none and link with nothing. Rows without an id stay alone with a
    null component; rows that repeat an id share the links of all their texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = count_cells(docs, _shingle_cells(n))
    sets = docs.mapInArrow(_sets(n, percent, counts), "doc_id long, n_shingles long, set_key long, set_check long, "
                           "signature binary, wide binary, leading array<long>").checkpoint()
    full = sets.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("set_key", "set_check", "n_shingles").agg(F.min("doc_id").alias("node"))
    member = full.select("doc_id", "set_key", "set_check", "n_shingles").join(
        classes, ["set_key", "set_check", "n_shingles"]).select("doc_id", "node")
    nodes = full.join(classes.withColumnRenamed("node", "doc_id"),
                      ["doc_id", "set_key", "set_check", "n_shingles"], "left_semi")
    rows = nodes.select(F.col("doc_id").alias("node"), F.posexplode("leading").alias("place", "shingle"))
    shared = rows.groupBy("shingle").count().where("count > 1")
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    dealt = (rows.join(shared, "shingle").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("shingle", "place", "node", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"))
             .join(nodes.select(F.col("doc_id").alias("node"), "n_shingles", "signature"), "node").checkpoint())

    def tiles(labels: DataFrame | None, nearest_only: bool) -> DataFrame:
        labelled = (dealt.withColumn("component", F.col("node")) if labels is None else
                    dealt.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
        return (labelled.repartition("shingle", "low", "high")
                .sortWithinPartitions("shingle", "low", "high", "n_shingles")
                .select("shingle", "low", "high", "place", "node", "n_shingles", "signature", "block", "component")
                .mapInArrow(_compare(percent, nearest_only), "a long, b long, apart int"))

    closest = tiles(None, True).groupBy("b").agg(F.min(F.struct("apart", "a")).alias("best")).select("best.a", "b")
    links = _linked(closest, nodes, docs, n, percent).checkpoint()
    rest = tiles(connected_components(links, "a", "b"), False).select("a", "b").distinct()
    links = links.unionByName(_linked(rest, nodes, docs, n, percent))
    # Rows that share an id but not their text tie their classes together.
    twice = member.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    component = connected_components(links.unionByName(twice.select("a", "b")), "a", "b")
    of = (member.join(component, "node", "left")
          .groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("component_id")))
    return (sets.select("doc_id", "n_shingles").join(of, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one(docs: DataFrame, **limits) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates: the one with the smallest id.

    Rows whose id is missing or repeated are told apart by a hash of their text.
    Of those with equal texts one is compared, and it gives way to rows with an
    id of their own.
    """
    shared = (docs.groupBy(F.col("doc_id").alias("_shared")).count().where("count > 1 or _shared is null")
              .select("_shared", F.lit(True).alias("_is_shared")))
    keyed = docs.withColumn("_key", F.col("doc_id").cast("long"))
    if not shared.isEmpty():
        keyed = keyed.join(shared, docs["doc_id"].eqNullSafe(F.col("_shared")), "left")
        by_text = F.xxhash64("text").bitwiseAND((1 << 61) - 1) + F.lit(1 << 62)
        keyed = (keyed.where("_is_shared is null")
                 .unionByName(keyed.where("_is_shared").withColumn("_key", by_text).dropDuplicates(["_key"])))
    copies = (duplicate_classes(keyed.select(F.col("_key").alias("doc_id"), "text"), **limits)
              .where("component_id < doc_id").select(F.col("doc_id").alias("_key")).distinct())
    return keyed.join(copies, "_key", "left_anti").select(*docs.columns)
