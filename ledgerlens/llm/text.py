"""Vectorised text helpers shared by the corpus operators.

Spark hands Python tasks Arrow batches; the helpers here view each text's
UTF-8 bytes in place and compute word and n-gram fingerprints with numpy, so
no Python object is made per word. Fingerprints are 64-bit, the same in every
process, and never depend on Python's own string hashing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything but ASCII letters, ASCII digits and bytes of non-ASCII characters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Maps A-Z to a-z and leaves all other bytes alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all output bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_tables = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, kept for the next text."""
    if len(_tables["up"]) <= n:
        size = max(n + 1, 2 * len(_tables["up"]), 1 << 16)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables["up"], _tables["down"]


def _running(codes: np.ndarray) -> np.ndarray:
    up, _ = _powers(len(codes))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return total


def texts(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Each value's UTF-8 bytes as a view into the batch; None for null."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i, ok in enumerate(valid):
        yield raw[at[i]:at[i + 1]] if ok else None


def word_spans(raw: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of each word."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~separators[raw]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = _running(_BYTE_CODES[raw])
    _, down = _powers(len(raw))
    return mix((total[ends] - total[starts]) * down[starts])


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A fingerprint of every run of ``n`` consecutive words (none if there are fewer)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = _running(words)
    _, down = _powers(len(words))
    return mix((total[n:] - total[:-n]) * down[:count])


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-word shingles; a shorter text is one shingle, an empty one has none."""
    return np.unique(gram_hashes(words, min(n, len(words)))) if len(words) else words


def byte_grams(raw: np.ndarray, n: int) -> np.ndarray:
    """Every run of ``n`` (at most 8) bytes as one integer."""
    count = len(raw) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    padded = np.zeros(len(raw) + 8, np.uint8)
    padded[:len(raw)] = raw
    wide = np.ndarray(count, np.dtype("<u8"), padded.data, strides=(1,))
    return wide & np.uint64((1 << 8 * n) - 1)


def buckets(values: np.ndarray, bits: int) -> np.ndarray:
    """Spread 64-bit values over ``2**bits`` buckets."""
    return ((values * np.uint64(_BASE)) >> np.uint64(64 - bits)).astype(np.int64)


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit fingerprints as Spark's signed longs."""
    return values.view(np.int64)


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch with the columns in the schema's order."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema)


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one array per row."""
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))


def pieces(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The text between each start and end, as a string column."""
    sizes = ends - starts
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets),
                                            pa.py_buffer(np.ascontiguousarray(raw[at]))).cast(pa.string())
