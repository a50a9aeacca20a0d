"""Words of a whole Arrow batch as numpy arrays of 64-bit hashes.

Texts stay UTF-8 bytes: word edges are found with a byte table and every word
is hashed by a polynomial over its bytes, so no Python object is made per word.
Long texts are cut into pieces at word edges, which bounds the memory of the
temporary arrays whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 21  # bytes hashed at a time
BATCH_BYTES = 4 << 20  # text bytes handled at a time by the operators
GAP_STEP = np.uint64(0x9E3779B97F4A7C15)

_BYTE = np.arange(256)
_ODD = 0x5851F42D4C957F2D
_INVERSE = pow(_ODD, -1, 1 << 64)

# Bytes of words made of letters and digits: 0-9, A-Z, a-z and everything beyond ASCII.
ALNUM = (
    ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x41) & (_BYTE <= 0x5A)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)
)
# Bytes of words between white space: everything but space, tab, line feed, VT, FF and CR.
SOLID = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
# A-Z to a-z, all other bytes unchanged.
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)
SAME = _BYTE.astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUE = mix((_BYTE.astype(np.uint64) + np.uint64(1)) * GAP_STEP)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_UP = _powers(_ODD, PIECE + 1)
_DOWN = _powers(_INVERSE, PIECE + 1)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n+1 offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` text bytes; a longer text is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total, start = np.cumsum(lengths), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def find_words(raw: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word, a maximal run of bytes of ``kind`` inside one text."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = kind[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[starts] = inside[starts]
    ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(raw: np.ndarray, first: np.ndarray, end: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each of the given byte spans, which ascend and don't overlap."""
    out = np.zeros(len(first), np.uint64)
    at, value = 0, _VALUE[fold]
    while at < len(first):
        base = int(first[at])
        stop = max(at + 1, int(np.searchsorted(end, base + PIECE, "right")))
        size = int(end[stop - 1]) - base
        up, down = (_UP, _DOWN) if size <= PIECE else (_powers(_ODD, size + 1), _powers(_INVERSE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(value[raw[base : base + size]] * up[:size], out=sums[1:])
        s, e = first[at:stop] - base, end[at:stop] - base
        out[at:stop] = (sums[e] - sums[s]) * down[s]
        at = stop
    return mix(out)


def word_hashes(column: pa.Array, kind: np.ndarray, fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and the n+1 word offsets of its texts."""
    raw, offsets = text_bytes(column)
    first, end = find_words(raw, offsets, kind)
    return hash_spans(raw, first, end, fold), np.searchsorted(first, offsets)


def gram_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words starting at each word, and whether they end inside the text."""
    if len(words) < size:
        return np.zeros(len(words), np.uint64), np.zeros(len(words), bool)
    out = np.zeros(len(words), np.uint64)
    n = len(words) - size + 1
    for i in range(size):
        out[:n] = out[:n] * np.uint64(_ODD) + words[i : i + n]
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    return mix(out), room >= size
