"""Vectorised words, word hashes and word n-grams of whole Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Work is done on the raw UTF-8 buffer of a text column, a bounded block of
rows at a time, so that memory does not follow the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that are hashed at once; a single longer text is a block of its own.
BLOCK_BYTES = 1 << 20
# Rows of a block at most, so that a row number and 52 bits of a hash fit one integer.
BLOCK_ROWS = 1 << 12
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_GRAM = _U64(0xD6E8FEB86659FD93)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective mixing of 64-bit values, so that every output bit depends on every input bit."""
    x = np.array(x, dtype=_U64, copy=True)
    x ^= x >> _U64(33)
    x *= _U64(0xFF51AFD7ED558CCD)
    x ^= x >> _U64(33)
    x *= _U64(0xC4CEB9FE1A85EC53)
    x ^= x >> _U64(33)
    return x


_BYTE_CODES = mix64(np.arange(1, 257, dtype=_U64))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Everything in ASCII but letters and digits, for words without their punctuation.
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=_U64)
    down = np.ones(1, dtype=_U64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=_U64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose texts hold about ``size`` bytes, never cutting a row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            end = min(end, at + BLOCK_ROWS, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


class Words:
    """The words of a block of texts: byte range, row and 64-bit hash of each.

    ``between`` marks the bytes that separate words.
    """

    def __init__(self, column: pa.Array, lower: bool = True, between: np.ndarray = _IS_SPACE):
        self.data, self.offsets = text_buffer(column)
        n = len(self.data)
        inside = ~between[self.data]
        first = np.zeros(n + 1, dtype=bool)
        first[self.offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | first[1:n]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | first[1:n]
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends) + 1
        self.row = np.searchsorted(self.offsets, self.start, side="right") - 1
        self.sums = prefix_sums(self.data, lower)
        self.hash = span_hash(self.sums, self.start, self.end)
        #: Index of the first word of each row, and the number of all words at the end.
        self.first = np.searchsorted(self.row, np.arange(len(column) + 1))

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.first)


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial sums of a byte buffer, from which any span's hash follows."""
    up, _ = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``start`` to ``end``, the same wherever the span lies."""
    _, down = _Powers.of(len(sums))
    return mix64((sums[end] - sums[start]) * down[start] + (end - start).astype(_U64))


def word_grams(words: Words, n: int, whole_if_shorter: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words: ``(row, index of the first word, hash)``.

    A text with fewer words gives its whole word sequence as one run, or none at all
    without ``whole_if_shorter``; a text without words gives none.
    """
    total = len(words.hash)
    count = max(0, total - n + 1)
    value = np.zeros(count, dtype=_U64)
    factor = _GRAM
    for j in range(n):
        value += words.hash[j : j + count] * factor
        factor = _U64(int(factor) * int(_GRAM) % (1 << 64))
    at = np.flatnonzero(words.row[:count] == words.row[n - 1 : n - 1 + count])
    row, value = words.row[at], mix64(value[at])
    if whole_if_shorter:
        short = np.flatnonzero((words.per_row > 0) & (words.per_row < n))
        if len(short):
            whole = np.zeros(len(short), dtype=_U64)
            factor = _GRAM
            for j in range(n - 1):
                there = words.per_row[short] > j
                whole[there] += words.hash[words.first[short[there]] + j] * factor
                factor = _U64(int(factor) * int(_GRAM) % (1 << 64))
            row, at = np.concatenate([row, short]), np.concatenate([at, words.first[short]])
            value = np.concatenate([value, mix64(whole + words.per_row[short].astype(_U64))])
            order = np.argsort(row, kind="stable")
            row, at, value = row[order], at[order], value[order]
    return row, at, value


def gram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``n``-word runs of each row: ``(row, 52-bit hash)``, sorted by both."""
    row, _, value = word_grams(words, n)
    packed = np.unique(row.astype(_U64) << _U64(52) | value >> _U64(12))
    return (packed >> _U64(52)).astype(np.int64), packed & _U64((1 << 52) - 1)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow binary column: the raw bytes of each row's share of ``values``."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts * values.itemsize, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
