"""Approximate counts of hashed values over a whole table, in an array of fixed size.

Every value falls into one of ``2 ** CELL_BITS`` cells, and a cell counts all its
values. A value's own count is therefore never above its cell's. Tasks send only
the cells they have filled, in blocks that are summed apart from one another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm import text as tx

CELL_BITS, BLOCK_BITS = 25, 16
_PART = pa.schema([("block", pa.int32()), ("cells", pa.binary()), ("counts", pa.binary())])
_WHOLE = pa.schema([("block", pa.int32()), ("counts", pa.binary())])


def cells_of(hashes: np.ndarray) -> np.ndarray:
    """The cell of each hashed value."""
    return tx.buckets(hashes, CELL_BITS)


def _count(cells_in: Callable[[pa.RecordBatch], Iterator[np.ndarray]], most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.uint8)
        for found in (cells for b in batches for cells in cells_in(b)):
            cells, n = np.unique(found, return_counts=True)
            counts[cells] = np.minimum(counts[cells] + n, most)
        filled = np.flatnonzero(counts)
        blocks, starts = np.unique(filled >> BLOCK_BITS, return_index=True)
        for block, at in zip(blocks, np.split(filled, starts[1:]), strict=False):  # no values give one empty part
            yield tx.batch(_PART, [block], [(at & ((1 << BLOCK_BITS) - 1)).astype(np.uint16).tobytes()],
                           [counts[at].tobytes()])
    return run


def _sum(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts = None, np.zeros(1 << BLOCK_BITS, np.int64)
        whole = lambda: tx.batch(_WHOLE, [block], [np.minimum(counts, most).astype(np.uint8).tobytes()])
        for b in batches:
            for new, cells, n in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if new != block and block is not None:
                    yield whole()
                    counts[:] = 0
                block = new
                counts[np.frombuffer(cells, np.uint16)] += np.frombuffer(n, np.uint8)
        if block is not None:
            yield whole()
    return run


def count_cells(rows: DataFrame, cells_in: Callable[[pa.RecordBatch], Iterator[np.ndarray]], most: int = 255) -> np.ndarray:
    """How many values each cell holds, up to ``most`` (255 at the highest).

    ``cells_in`` returns the cells of a batch's values in one or more arrays.
    """
    found = (rows.mapInArrow(_count(cells_in, most), "block int, cells binary, counts binary")
             .repartition("block").sortWithinPartitions("block").mapInArrow(_sum(most), "block int, counts binary"))
    counts = np.zeros((1 << CELL_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.uint8)
    for r in found.toLocalIterator():  # at most 2 ** CELL_BITS bytes
        counts[r.block] = np.frombuffer(r.counts, np.uint8)
    return counts.ravel()
