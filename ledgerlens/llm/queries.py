"""The corpus operators over a folder of tables, with production settings.

``tables_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (bpe, collocations, decontaminate, language_id, license_scan, mixing, ngram_join, quality_model, quality_rules,
                            substring_dedup, url_filter, warc)
from ledgerlens.session import ensure_checkpoint_dir, shared_dir

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    ensure_checkpoint_dir(spark)
    return quality_rules.judge(_table(spark, tables_dir, "documents")).drop("text_key")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(_fold(3) != 1))
    return (language_id.predict(docs, model)
            .select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL, learning from the pages whose document is labelled poor or toxic.

    The last number in a page's path is the id of its document.
    """
    pages = _table(spark, tables_dir, "pages")
    document = F.regexp_extract(url_filter.url_parts()[1], r"(\d+)\D*$", 1).try_cast("long")
    labels = (_table(spark, tables_dir, "labels").groupBy("doc_id")
              .agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")).where("unwanted is not null"))
    labelled = pages.select("url", document.alias("doc_id")).join(labels, "doc_id")
    return url_filter.judge(pages, URL_RULES, labelled)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are cut out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return (substring_dedup.remove_repeats(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents state."""
    return license_scan.scan(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    path = warc.fresh_folder(shared_dir(spark))
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                  "refers_to", "url", "problem")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return (quality_model.score(docs, model)
            .select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that quote benchmark items."""
    return decontaminate.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return ngram_join.duplicate_classes(_table(spark, tables_dir, "documents"), n=3, percent=90)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from every document so that sources meet their target weights."""
    return mixing.mix(_table(spark, tables_dir, "documents")).drop("text_key")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text that they decode to.

    ``tokenizer_file`` is read by the driver; by default it is the word-level file in ``$TOKENIZER_DIR``.
    """
    definition = Path(tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").read_text("utf-8")
    coded = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents"), definition), definition)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 word phrases of each language that hold together best."""
    return collocations.mine(_table(spark, tables_dir, "documents"))
