"""Find licence statements by MinHash retrieval and exact containment.

Texts are read as words of letters and digits, A-Z as a-z. Windows twice as
long as a template's size class, at half overlap, hold any occurrence of the
template whole. Template and window then share at least a quarter of their
word pairs, and with ``BANDS`` bands of one MinHash value each they agree in some
band with a probability above 1 - 0.75 ** BANDS (over 0.99999). Templates of fewer
than ``SMALLEST`` / 2 word pairs share less than that, so they are looked up by
the pairs themselves. Retrieved templates are verified by counting their word
pairs in the window.

Some notices differ in a single word, such as a version, ``Lesser`` or
``NonCommercial``. A window must therefore hold all word pairs that set a
template apart from the similar wordings of other licences. Two licences that
are both stated in one window are both found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx
from ledgerlens.llm.license_texts import TEMPLATES

BANDS = 40
SMALLEST = 8
SIMILAR_PERCENT = 80
_FACTORS = tx.mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
_EMPTY = np.uint64(2**64 - 1)


def word_pairs(raw: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words."""
    raw = tx.LOWER[raw]
    return tx.gram_hashes(tx.word_hashes(raw, *tx.word_spans(raw, tx.PUNCTUATION)), 2)


class TemplateIndex:
    """Templates by size class with their MinHash values."""

    def __init__(self, templates: dict[str, list[str]]):
        self.classes: dict[int, list[tuple[str, np.ndarray, np.ndarray, np.ndarray]]] = {}
        known = [(name, np.unique(word_pairs(np.frombuffer(wording.encode(), np.uint8))))
                 for name, wordings in templates.items() for wording in wordings]
        for name, pairs in known:
            size = SMALLEST
            while size < len(pairs):
                size *= 2
            values = (pairs * _FACTORS[:, None]).min(axis=1)
            apart = [np.setdiff1d(pairs, other) for of, other in known if of != name]
            needed = [x for x in apart if 100 * (len(pairs) - len(x)) >= SIMILAR_PERCENT * len(pairs)]
            needed = np.unique(np.concatenate([pairs[:0], *needed]))
            self.classes.setdefault(size, []).append((name, pairs, values, needed))

    def find(self, raw: np.ndarray, percent: int) -> dict[str, tuple[int, int]]:
        """Licence to (percent of a wording's word pairs found, first word of that window)."""
        pairs = word_pairs(raw)
        best: dict[str, tuple[int, int]] = {}
        if not len(pairs):
            return best
        filled = np.full(-(-len(pairs) // SMALLEST) * SMALLEST, _EMPTY)
        blocks = np.full((BANDS, len(filled) // SMALLEST), _EMPTY)
        for a in range(0, len(filled), 1 << 16):  # bounds the memory of very long texts
            part = pairs[a:a + (1 << 16)]
            values = np.full((BANDS, -(-len(part) // SMALLEST) * SMALLEST), _EMPTY)
            np.multiply(part, _FACTORS[:, None], out=values[:, :len(part)])
            blocks[:, a // SMALLEST:a // SMALLEST + values.shape[1] // SMALLEST] = (
                values.reshape(BANDS, -1, SMALLEST).min(axis=2))
        size = SMALLEST
        while True:
            windows = np.minimum(blocks, np.concatenate([blocks[:, 1:], blocks[:, -1:]], axis=1))
            for name, wanted, values, needed in self.classes.get(size, ()):
                if 2 * len(wanted) < SMALLEST:
                    block = np.flatnonzero(np.isin(pairs, wanted)) // size
                    found = np.unique(np.concatenate([block, np.maximum(block - 1, 0)]))
                else:
                    found = np.flatnonzero((windows == values[:, None]).any(axis=0))
                for k in found:
                    window = pairs[k * size:(k + 2) * size]
                    share = 100 * int(np.isin(wanted, window).sum()) // len(wanted)
                    if share >= percent and np.isin(needed, window).all() and (
                            (share, -k * size) > (best.get(name, (0, 0))[0], -best.get(name, (0, 0))[1])):
                        best[name] = (share, int(k) * size)
            if size >= max(self.classes):
                return best
            if blocks.shape[1] % 2:
                blocks = np.concatenate([blocks, np.full((BANDS, 1), _EMPTY)], axis=1)
            blocks, size = np.minimum(blocks[:, ::2], blocks[:, 1::2]), 2 * size


def scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, percent: int = 90) -> DataFrame:
    """``doc_id``, ``license``, ``found_percent`` and ``first_word`` for each licence a document states.

    ``first_word`` is where the best-matching window begins. Documents without
    a statement, and null texts, give no row.
    """
    index = TemplateIndex(templates)
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("found_percent", pa.int32()),
                        ("first_word", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(i, name, share, at) for i, raw in enumerate(tx.texts(b.column("text"))) if raw is not None
                    for name, (share, at) in sorted(index.find(raw, percent).items())]
            of, names, shares, first = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield tx.batch(schema, b.column("doc_id").take(pa.array(of, pa.int64())), names, shares, first)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, license string, found_percent int, first_word long"))
