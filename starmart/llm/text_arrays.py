"""Words of many texts as numpy arrays.

Tasks receive texts as Arrow batches. These helpers read the UTF-8 bytes of a
batch in place and return one 64-bit hash for each word, so that work on
words runs as array operations instead of Python loops.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task.
SLICE_BYTES = 4 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Words are runs of anything but ASCII white space.
WHITE_SPACE = _WHITE

_PUNCT = np.zeros(256, bool)
_PUNCT[:0x80] = True
_PUNCT[0x30:0x3A] = _PUNCT[0x41:0x5B] = _PUNCT[0x61:0x7B] = False
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
NOT_ALPHANUMERIC = _PUNCT

_LOWER = bytes(b + 32 if 0x41 <= b < 0x5B else b for b in range(256))

_BASE = 0x9E3779B97F4A7C15
#: Longer words are hashed one by one.
_LONG = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """Words of a run of texts; ``first`` has, for each text, its first word's
    index, and one entry more for the end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each text; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give freed memory back to the system, since a Python worker outlives its
    tasks and shares the executor's memory with the others."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
        release_memory()


def words_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool = True) -> Words:
    """Hash every word of the texts given as bytes and offsets.

    A word is a run of bytes that ``separators`` doesn't mark; ``lower``
    treats A-Z as a-z. Equal words get equal hashes in every task.
    """
    raw = data.tobytes()
    inside = np.frombuffer(raw.translate((~separators).tobytes()), bool)
    heads, tails = inside.copy(), inside.copy()
    heads[1:] &= ~inside[:-1]
    tails[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    heads[cuts] |= inside[cuts]
    tails[cuts - 1] |= inside[cuts - 1]
    starts, ends = np.flatnonzero(heads), np.flatnonzero(tails) + 1
    if lower:
        raw = raw.translate(_LOWER)
    return Words(_hash_spans(raw, starts, ends - starts), starts, ends, np.searchsorted(starts, offsets))


def _hash_spans(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the given spans of bytes, eight bytes at a time."""
    eights = np.ndarray((len(raw) + 1,), "<u8", raw + bytes(8), strides=(1,))
    hashes = lengths.astype(np.uint64)
    live, at, left = slice(None), starts, lengths
    while len(at):
        block = eights[at]
        few = left < 8
        block[few] &= (np.uint64(1) << (left[few] * 8).astype(np.uint64)) - np.uint64(1)
        hashes[live] = mix(hashes[live] * np.uint64(_BASE) + block)
        more = np.flatnonzero((left > 8) & (left <= _LONG) if isinstance(live, slice) else left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > _LONG):
        word = raw[starts[i]: starts[i] + lengths[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the text of each.

    A text of fewer words, but not none, has its whole sequence as its only
    shingle.
    """
    h, rows, counts = words.hashes, words.rows(), words.counts
    n = len(h) - width + 1
    if n > 0:
        full = rows[:n] == rows[width - 1:]
        value = np.full(n, np.uint64(width))
        for k in range(width):
            value = value * np.uint64(_BASE) + h[k: k + n]
        values, at = mix(value[full]), rows[:n][full]
    else:
        values, at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        extra = np.empty(len(short), np.uint64)
        for i, row in enumerate(short):
            value = np.uint64(counts[row])
            with np.errstate(over="ignore"):
                for x in h[words.first[row]: words.first[row + 1]]:
                    value = value * np.uint64(_BASE) + x
            extra[i] = value
        values, at = np.concatenate([values, mix(extra)]), np.concatenate([at, short])
        order = np.argsort(at, kind="stable")
        values, at = values[order], at[order]
    return values, at


def distinct_by_row(values: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each row, row after row, and the offsets of the rows."""
    ends = np.searchsorted(rows, np.arange(n_rows + 1))
    values = values.copy()
    for a, b in zip(ends[:-1], ends[1:]):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[ends]


def lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """An Arrow list column of the 64-bit values between offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
