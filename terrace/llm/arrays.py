"""Vectorised word, window and shingle hashing over Arrow batches of texts.

Everything here works on flat numpy arrays that cover many documents at once, so the cost
per word is a few array operations and no Python loop. Batches are cut into slices of
bounded size first; only a single text longer than the bound makes a larger slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
ROW_BITS = 10
HASH_BITS = 64 - ROW_BITS

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (all bits depend on all bits)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1) modulo 2 ** 64; kept up to the usual slice size."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if size <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into ranges of at most 1024 rows and ``limit`` bytes of text (or one row)."""
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + (1 << ROW_BITS), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, offset_buffer, data_buffer = column.buffers()
    if offset_buffer is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Hashes of all words of a slice, in text order.

    ``hashes[i]`` belongs to the text ``owner(i)``; text t has the words
    ``first[t] .. first[t + 1] - 1``.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        data, offsets = text_bytes(column)
        if lower:
            data = LOWER[data]
        if len(data) == 0:
            self.hashes = np.zeros(0, np.uint64)
            self.first = np.zeros(len(offsets), np.int64)
            return
        inside = ~IS_SPACE[data]
        before = np.empty_like(inside)
        before[0] = False
        before[1:] = inside[:-1]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[-1] = False
        after[:-1] = inside[1:]
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        terms = (data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data) + 1)[:len(data)]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        self.hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])
        self.first = np.searchsorted(starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The row number of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def left(self) -> np.ndarray:
        """How many words its text has from each word on, that word included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, built from runs of half the length.

    Runs may cross from one text into the next; callers mask those with ``Words.left``.
    """
    total = len(words) - length + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    block, size, done, out = words, 1, 0, None
    while True:
        if length & size:
            out = block if out is None else _join(out, block[done:])
            done += size
        if done == length:
            return out[:total]
        block = _join(block, block[size:])
        size *= 2


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n = min(len(left), len(right))
    return mix(left[:n] * np.uint64(0xD6E8FEB86659FD93) + right[:n])


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Minimum of every ``length`` consecutive values."""
    total = len(values) - length + 1
    if total <= 0:
        return values[:0]
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:total], values[length - size:length - size + total])


def to_planes(values: np.ndarray) -> bytes:
    """Integers as byte planes (all lowest bytes, then the next ones): equal high bytes
    lie together, which the shuffle's compression removes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(data: bytes, kind=np.uint64) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(kind)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the hash's high half, so that a sorted array falls into contiguous buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each lower-cased text, as (row, hash) sorted by both.

    A text of fewer words has its whole word sequence as its one shingle; a text without
    words has none. Hashes have 54 bits, at the upper end of their 64, so that row and hash
    sort as one number; ``column`` is that of a slice, with at most 1024 rows.
    """
    words = Words(column, lower=True)
    hashes = window_hashes(words.hashes, size)
    whole = words.left()[:len(hashes)] >= size
    rows, found = [words.owners()[:len(hashes)][whole]], [hashes[whole]]
    for length in range(1, size):
        short = np.flatnonzero(words.counts == length)
        if len(short):
            rows.append(short)
            found.append(mix(window_hashes(words.hashes, length)[words.first[short]] + np.uint64(length)))
    both = np.sort(with_row(np.concatenate(rows), np.concatenate(found)))
    both = both[np.r_[True, both[1:] != both[:-1]][:len(both)]]
    return (both >> np.uint64(HASH_BITS)).astype(np.int64), both << np.uint64(ROW_BITS)


def with_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Row number and the upper 54 bits of a value as one sortable number."""
    return rows.astype(np.uint64) << np.uint64(HASH_BITS) | values >> np.uint64(ROW_BITS)
