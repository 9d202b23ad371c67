"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Tasks receive Arrow batches; :func:`chunks` cuts them into runs of rows whose
texts take about a megabyte, so the arrays built per byte stay small however
many rows a batch holds.  A text is never cut: one long text is a chunk alone.

Hashes are 64-bit polynomials over the bytes (arithmetic modulo 2**64, odd
base), so the hash of any span comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64, kept for the next chunk."""
    held = _powers.get(base)
    if held is None or len(held) < count:
        steps = np.full(max(count, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        held = np.multiply.accumulate(steps)
        if count <= 4 * CHUNK_BYTES:
            _powers[base] = held
    return held[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and did it occur before?"""
    often = np.zeros(len(keys), bool)
    later = np.zeros(len(keys), bool)
    if len(keys) > 1:
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        later[order[1:]] = same
        often[order[1:]] = same
        often[order[:-1]] |= same
    return often, later


class Chunk:
    """The texts of some rows as one byte array; a null text has no bytes."""

    def __init__(self, batch: pa.RecordBatch, text: str = "text"):
        self.batch = batch
        column = batch.column(batch.schema.get_field_index(text))
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        whole = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.rows = len(column)

    def words(self, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every run of bytes that are no separators."""
        is_word = np.ones(256, bool)
        is_word[list(separators)] = False
        inside = is_word[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        begin, end = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[begin] = inside[begin]
        last[end] = inside[end]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def prefix_hash(self, lower: bool = False) -> np.ndarray:
        """Prefix sums that :meth:`span_hash` takes; lower folds A-Z to a-z."""
        code = _BYTE_CODE[_LOWER] if lower else _BYTE_CODE
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(code[self.data] * powers(_BASE, len(self.data)), out=sums[1:])
        return sums

    def span_hash(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span, wherever it lies."""
        return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])

    def per_row(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count, or sum of whole-number weights, for each row."""
        return np.bincount(rows, weights, self.rows).astype(np.int64)


def ngram_hash(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def chunks(
    batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES, most_rows: int = CHUNK_BYTES
) -> Iterator[Chunk]:
    """Cut Arrow batches into chunks of at most ``most_rows`` rows that hold at
    most ``limit`` text bytes, or of one row."""
    for batch in batches:
        sizes = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset + 1 : sizes.offset + len(sizes) + 1]
        at, done = 0, int(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset]) if len(sizes) else 0
        while at < len(sizes):
            upto = min(max(int(np.searchsorted(ends, done + limit, "right")), at + 1), at + most_rows)
            yield Chunk(batch.slice(at, upto - at), text)
            at, done = upto, int(ends[upto - 1])
