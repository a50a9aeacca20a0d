"""Cutting texts where a tokenizer never joins what stands on both sides, and encoding each distinct span once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from claimflow.llm.words import SAME, hash_spans

_BYTE = np.arange(256)
# Space, tab, line feed and carriage return: white space to every tokenizer.
BLANK = (_BYTE == 0x20) | (_BYTE == 0x09) | (_BYTE == 0x0A) | (_BYTE == 0x0D)
# Bytes that may end a white-space character beyond ASCII, and those that stand before them in it.
_SPACE_END = np.isin(_BYTE, [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_SPACE_MID = np.isin(_BYTE, [0xC2, 0x80, 0x81, 0x9A])
_PRINTED = (_BYTE > 0x20) & (_BYTE < 0x7F)

ENCODE_BYTES = 1 << 20  # text bytes handed to a tokenizer in one call


def spans_before_blanks(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that cover every text, cut before a blank that follows a character that is no white space.

    Tokenizers that split off words with the space before them match no pattern
    across such a cut, so the tokens of a text are those of its spans in a row.
    """
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    solid = _PRINTED[raw]
    wide = raw >= 0x80
    wide[1:] &= ~(_SPACE_END[raw[1:]] & _SPACE_MID[raw[:-1]])
    solid |= wide
    cut = np.zeros(len(raw), bool)
    cut[1:] = BLANK[raw[1:]] & solid[:-1]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    first = np.flatnonzero(cut)
    return first, np.append(first[1:], len(raw))


class SpanCache:
    """Encodes text spans, each distinct one about once.

    ``encode`` takes a list of strings and returns the length of each encoding and
    all encodings in a row (or None where lengths are enough). A span is looked up in
    one slot of a table, which keeps the span seen last; an ousted one is encoded
    again. Past ``room`` encodings the cache starts anew, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray | None]], room: int = 3 << 20, slots: int = 1 << 22):
        self.encode, self.room, self.slots = encode, room, slots
        self._clear()

    def _clear(self) -> None:
        self.keys, self.place = np.zeros(self.slots, np.uint64), np.full(self.slots, -1, np.int32)
        self.size, self.used = 0, 0
        self.lengths, self.starts, self.flat = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64), np.zeros(1 << 18, np.uint32)

    def find(self, raw: np.ndarray, first: np.ndarray, end: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
        """For each span its place in ``lengths`` and ``starts``; ``flat`` holds the encodings.

        Spans that are equal after ``fold`` share an encoding.
        """
        if self.size > self.room:
            self._clear()
        hashes = hash_spans(raw, first, end, fold)
        slot = (hashes & np.uint64(self.slots - 1)).astype(np.int64)
        place = self.place[slot].astype(np.int64)
        new = np.flatnonzero((self.keys[slot] != hashes) | (place < 0))
        if len(new):
            keys, one, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            place[new] = self.size + which
            self._learn(raw, first[one], end[one])
            slot = slot[one]
            self.keys[slot] = keys
            self.place[slot[self.keys[slot] == keys]] = place[one][self.keys[slot] == keys]
        return place

    def _learn(self, raw: np.ndarray, first: np.ndarray, end: np.ndarray) -> None:
        sizes, start = np.cumsum(end - first), 0
        while start < len(first):
            stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + ENCODE_BYTES, "right")))
            n, ids = self.encode([raw[a:b].tobytes().decode() for a, b in zip(first[start:stop], end[start:stop], strict=True)])
            self.lengths, self.starts = _with_room(self.lengths, self.size + len(n)), _with_room(self.starts, self.size + len(n))
            self.lengths[self.size : self.size + len(n)] = n
            if ids is not None:
                self.flat = _with_room(self.flat, self.used + len(ids))
                self.flat[self.used : self.used + len(ids)] = ids
                self.starts[self.size : self.size + len(n)] = self.used + np.cumsum(n) - n
                self.used += len(ids)
            self.size += len(n)
            start = stop


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size, len(values)), values.dtype)])


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + length]`` in a row."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
