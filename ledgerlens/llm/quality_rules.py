"""Quality rules: per-document counts, and lines that many documents of one host share.

A line is template text when more than ``max_documents`` distinct documents of
its host carry it, and at least ``min_host_percent`` of all its distinct
documents: in a large host, ordinary short sentences also recur. Template lines
are removed, and a document that is left with too small a share of its words is
rejected.

Copies must not make their own content look like a template, so near copies
count as one document. Each text has ``BANDS`` keys, each made of ``ROWS``
MinHash values of its word triples, and counts under the key that most texts of
its host share. Texts with 95% of their triples in common share a key almost
surely; a template that fills a third of a page rarely decides any.

Only 8-byte hashes are shuffled, never texts, and all counts are partially
aggregated before their shuffle, so one hot host or line is spread over all
tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
BANDS, ROWS = 8, 5
_FACTORS = tx.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("host", pa.string()),
                     *((name, pa.int64()) for name in _COUNTS),
                     ("line_hashes", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int32())),
                     ("content_keys", pa.list_(pa.int64()))])
_DDL = ("doc_id long, text_key long, host string, " + ", ".join(f"{c} long" for c in _COUNTS)
        + ", line_hashes array<long>, line_words array<int>, content_keys array<long>")


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words covered by a window of words that occurs at least twice."""
    grams = tx.gram_hashes(words, window)
    if len(grams) < 2:
        return 0
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    again = np.zeros(len(grams), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(again)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def content_keys(words: np.ndarray) -> np.ndarray:
    """``BANDS`` keys of a text's word hashes; near copies have most of them in common."""
    grams = tx.gram_hashes(words, min(3, len(words))) if len(words) else np.zeros(1, np.uint64)
    least = np.array([(grams * f).min() for f in _FACTORS], np.uint64)
    return tx.mix((tx.mix(least) * _FACTORS).reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _line_hash(line: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(b" ".join(line.lower().split()), digest_size=8).digest(), "little", signed=True)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = np.zeros(0, np.uint8)
    for b in batches:
        rows, hashes, sizes, keys = [], [], [], []
        for raw in tx.texts(b.column("text")):
            raw = nothing if raw is None else raw
            starts, ends = tx.word_spans(raw)
            points = ((raw & 0xC0) != 0x80) & ~tx.WHITE_SPACE[raw]
            lines = raw.tobytes().split(b"\n")
            with_words = [x for x in lines if x.strip()]
            words = tx.word_hashes(raw, starts, ends)
            rows.append((len(starts), int(points.sum()), int(SYMBOLS[raw].sum()),
                         len(with_words) - len(set(with_words)),
                         repeated_words(words)))
            keys.append(content_keys(words))
            hashes.append(np.array([_line_hash(x) for x in lines], np.int64))
            sizes.append(np.array([len(x.split()) for x in lines], np.int32))
        counts = np.array(rows, np.int64).reshape(-1, len(_COUNTS))
        yield tx.batch(_SCHEMA, b.column("doc_id"), b.column("text_key"), b.column("host"), *counts.T,
                       tx.lists(hashes, pa.int64()), tx.lists(sizes, pa.int32()), tx.lists(keys, pa.int64()))


def _templates(measured: DataFrame, max_documents: int, min_host_percent: int) -> DataFrame:
    """``host`` and ``hash`` of each template line."""
    texts = measured.groupBy("host", "text_key").agg(F.first("content_keys").alias("content_keys"),
                                                     F.first("line_hashes").alias("line_hashes")).checkpoint()
    keys = texts.select("host", "text_key", F.explode("content_keys").alias("key"))
    shared = keys.groupBy("host", "key").count().where("count > 1")
    copies = (keys.join(shared, ["host", "key"]).groupBy("host", "text_key")
              .agg(F.max(F.struct("count", "key")).alias("most")).select("host", "text_key", "most.key"))
    texts = (texts.join(copies, ["host", "text_key"], "left")
             .select("host", F.coalesce("key", "text_key").alias("document"), "line_hashes"))
    documents = texts.select("host", "document").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    held = (texts.select("host", "document", F.explode("line_hashes").alias("hash")).distinct()
            .groupBy("host", "hash").count().where(F.col("count") > max_documents))
    return (held.join(documents, "host").where(100 * F.col("count") >= min_host_percent * F.col("documents"))
            .select("host", "hash"))


def judge(docs: DataFrame, host: str = "source", max_documents: int = 20, min_host_percent: int = 5,
          min_left_percent: int = 30, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (``doc_id``, ``text`` and the host column).

    Returns doc_id, text_key (a hash of the text, so that rows which share an
    id stay apart), the five counts, template_lines (positions of removed
    lines), words_left, base_failed and kept. A null text has no words and
    fails; documents without a host form one host. Other columns are ignored.
    """
    spark_rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                             F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    measured = spark_rows.mapInArrow(_measure, _DDL).checkpoint()
    lines = (measured.select("doc_id", "text_key", "host",
                             F.posexplode(F.arrays_zip("line_hashes", "line_words")).alias("line", "of"))
             .select("doc_id", "text_key", "host", "line", F.col("of.line_hashes").alias("hash"),
                     F.col("of.line_words").alias("words")).where("words > 0"))
    removed = (lines.join(_templates(measured, max_documents, min_host_percent), ["host", "hash"])
               .groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
               .agg(F.collect_set(F.struct("line", "words")).alias("removed")))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (measured.join(removed, F.expr("doc_id <=> of_id and text_key = of_key"), "left")
            .select("doc_id", "text_key", *_COUNTS,
                    F.coalesce(F.col("removed.line"), F.array().cast("array<int>")).alias("template_lines"),
                    (F.col("n_words") - F.coalesce(gone, F.lit(0))).alias("words_left"), failed.alias("base_failed"))
            .withColumn("kept", ~F.col("base_failed")
                        & (100 * F.col("words_left") >= min_left_percent * F.col("n_words"))))


def clean(docs: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that pass, without their template lines and otherwise as they were."""
    verdict = (judge(docs, **limits).where("kept").dropDuplicates(["doc_id", "text_key"])
               .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
                       F.col("template_lines").alias("_lines")))
    lines = F.filter(F.split("text", "\n", -1), lambda x, i: ~F.array_contains("_lines", i))
    text = F.when(F.size("_lines") == 0, F.col("text")).otherwise(F.array_join(lines, "\n"))
    return (docs.join(verdict, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key")))
            .withColumn("text", text).select(*docs.columns))
